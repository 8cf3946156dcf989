-- All columns but the surrogate keys.
SELECT patient_id, mrn, first_name, last_name, date_of_birth, gender,
    change_id IS NOT NULL AS inserted
FROM (FROM ($complete_patients) UNION ALL BY NAME FROM ($valid_patient_changes))
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY change_id NULLS FIRST) = 1
