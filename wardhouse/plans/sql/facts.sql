-- The encounters that become facts, with their labels and what follows from their own dates.
SELECT
    e.*,
    specialty_id,
    specialty_name,
    department_name,
    concat(p.first_name, ' ', p.last_name) AS provider_name,
    CAST(date_trunc('month', encounter_date) AS DATE) AS month_start,
    CAST(strftime(encounter_date, '%Y%m%d') AS INT) AS encounter_date_key,
    CAST(strftime(discharge_date, '%Y%m%d') AS INT) AS discharge_date_key,
    CAST(greatest(date_diff('day', encounter_date::DATE, discharge_date::DATE), 0) AS INT)
        AS length_of_stay_days
FROM encounters AS e
JOIN providers AS p USING (provider_id)
JOIN (FROM specialties WHERE COLUMNS(*) IS NOT NULL) USING (specialty_id)
JOIN (FROM departments WHERE COLUMNS(*) IS NOT NULL) AS d ON d.department_id = e.department_id
WHERE encounter_date IS NOT NULL
    AND encounter_type IS NOT NULL
    AND p.first_name IS NOT NULL AND p.last_name IS NOT NULL AND p.credential IS NOT NULL
    AND patient_id IN (SELECT patient_id FROM ($complete_patients))
