WITH fact AS ($facts), cohort AS (
    SELECT *, strftime(discharge_date::DATE + 30, '%Y%m%d')::INT AS cutoff_date_key
    FROM fact
    WHERE encounter_type = 'Inpatient'
        AND discharge_date::DATE + 30 <= (SELECT max(event_day) FROM ($event_days))
)
SELECT
    c.encounter_id, c.patient_id, c.specialty_id, c.discharge_date_key, c.cutoff_date_key,
    n.encounter_id IS NOT NULL AS is_readmitted,
    n.encounter_date_key AS next_date_key,
    n.encounter_id AS next_encounter_id
FROM cohort AS c
LEFT JOIN fact AS n ON n.patient_id = c.patient_id
    AND n.encounter_date_key BETWEEN c.discharge_date_key + 1 AND c.cutoff_date_key
QUALIFY row_number() OVER (
    PARTITION BY c.encounter_id ORDER BY n.encounter_date_key, n.encounter_id
) = 1
