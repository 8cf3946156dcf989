SELECT patient_id, encounter_type, encounter_date::DATE AS visit_day
FROM encounters
WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL
