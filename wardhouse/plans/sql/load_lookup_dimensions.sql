-- All columns but the surrogate key.
SELECT 'dim_department' AS dimension, department_id AS source_id, NULL AS code,
    department_name AS name, floor::SMALLINT AS floor, capacity
FROM departments WHERE COLUMNS(*) IS NOT NULL
UNION ALL
SELECT 'dim_specialty', specialty_id, specialty_code, specialty_name, NULL, NULL
FROM specialties WHERE COLUMNS(*) IS NOT NULL
UNION ALL
SELECT 'dim_diagnosis', diagnosis_id, icd10_code, icd10_description, NULL, NULL
FROM diagnosis_codes WHERE COLUMNS(*) IS NOT NULL
UNION ALL
SELECT 'dim_procedure', procedure_id, cpt_code, cpt_description, NULL, NULL
FROM procedure_codes WHERE COLUMNS(*) IS NOT NULL
