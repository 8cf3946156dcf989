SELECT DISTINCT encounter_id, icd10_code, cpt_code
FROM ($linked_pairs)
JOIN diagnosis_codes USING (diagnosis_id)
JOIN procedure_codes USING (procedure_id)
