SELECT *
FROM encounter_diagnoses
JOIN (FROM diagnosis_codes WHERE COLUMNS(*) IS NOT NULL) USING (diagnosis_id)
WHERE diagnosis_sequence IS NOT NULL AND encounter_id IN (SELECT encounter_id FROM ($facts))
