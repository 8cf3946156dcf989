SELECT
    year, specialty_name, encounter_type, age_group,
    count(*) AS total_encounters,
    count(DISTINCT patient_id) AS unique_patients,
    sum(total_allowed_amount)::DECIMAL(22, 2) AS total_allowed_amount
FROM (SELECT *, year(encounter_date)::SMALLINT AS year FROM ($measured_facts))
JOIN ($patient_ages) USING (patient_id)
GROUP BY CUBE (year, specialty_name, encounter_type, age_group)
HAVING count(*) > 0
