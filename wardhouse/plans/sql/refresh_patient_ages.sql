WITH earlier AS (
    SELECT patient_id, DATE '2025-12-01' AS as_of, $completed_years AS age_years,
        $age_group AS age_group
    FROM ($complete_patients)
)
SELECT
    patient_id,
    earlier.age_years AS previous_age_years,
    earlier.age_group AS previous_age_group,
    later.age_years,
    later.age_group,
    earlier.age_group <> later.age_group AS group_changed
FROM earlier JOIN ($patient_ages) AS later USING (patient_id)
WHERE earlier.age_years <> later.age_years
