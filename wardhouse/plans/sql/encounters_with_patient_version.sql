WITH matched AS (
    SELECT encounter_id, e.patient_id, change_id, date_of_birth, gender,
        encounter_date::DATE AS as_of
    FROM encounters AS e
    LEFT JOIN (FROM ($complete_patients) UNION ALL BY NAME FROM ($valid_patient_changes)) AS s
        ON s.patient_id = e.patient_id AND ifnull(changed_at, '-infinity') <= encounter_date
    WHERE e.patient_id IS NOT NULL AND encounter_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY encounter_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT * EXCLUDE (as_of), $completed_years AS age_years, $age_group AS age_group FROM matched
