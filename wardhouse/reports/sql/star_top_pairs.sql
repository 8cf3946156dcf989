SELECT icd10_code, cpt_code, encounter_count
FROM ($load_pair_counts)
JOIN diagnosis_codes USING (diagnosis_id)
JOIN procedure_codes USING (procedure_id)
ORDER BY encounter_count DESC, icd10_code, cpt_code
LIMIT 20
