-- Every distinct encounter, diagnosis and procedure that links connect.
SELECT DISTINCT encounter_id, diagnosis_id, procedure_id
FROM encounter_diagnoses JOIN encounter_procedures USING (encounter_id)
WHERE diagnosis_id IS NOT NULL AND procedure_id IS NOT NULL
