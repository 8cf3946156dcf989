WITH stored AS (SELECT encounter_id FROM ($facts)), corrected AS ($corrected_encounters)
SELECT
    encounter_id, encounter_date_key, discharge_date_key, patient_id, provider_id, specialty_id,
    department_id, encounter_type, length_of_stay_days,
    CASE
        WHEN encounter_id NOT IN (FROM stored) THEN 'inserted'
        WHEN change_id IS NOT NULL THEN 'updated'
        ELSE 'kept'
    END AS action
FROM (WITH encounters AS (FROM corrected) FROM ($facts))
