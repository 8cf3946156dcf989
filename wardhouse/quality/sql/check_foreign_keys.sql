SELECT 'providers' AS table_name, 'specialty_id' AS column_name, 'specialties' AS parent_table,
    $orphan_figures
FROM (
    SELECT specialty_id AS v, v IN (SELECT specialty_id FROM specialties) AS found
    FROM providers
)
UNION ALL SELECT 'providers', 'department_id', 'departments', $orphan_figures
FROM (
    SELECT department_id AS v, v IN (SELECT department_id FROM departments) AS found
    FROM providers
)
UNION ALL SELECT 'encounters', 'patient_id', 'patients', $orphan_figures
FROM (
    SELECT patient_id AS v, v IN (SELECT patient_id FROM patients) AS found
    FROM encounters
)
UNION ALL SELECT 'encounters', 'provider_id', 'providers', $orphan_figures
FROM (
    SELECT provider_id AS v, v IN (SELECT provider_id FROM providers) AS found
    FROM encounters
)
UNION ALL SELECT 'encounters', 'department_id', 'departments', $orphan_figures
FROM (
    SELECT department_id AS v, v IN (SELECT department_id FROM departments) AS found
    FROM encounters
)
UNION ALL SELECT 'encounter_diagnoses', 'encounter_id', 'encounters', $orphan_figures
FROM (
    SELECT encounter_id AS v, v IN (SELECT encounter_id FROM encounters) AS found
    FROM encounter_diagnoses
)
UNION ALL SELECT 'encounter_diagnoses', 'diagnosis_id', 'diagnosis_codes', $orphan_figures
FROM (
    SELECT diagnosis_id AS v, v IN (SELECT diagnosis_id FROM diagnosis_codes) AS found
    FROM encounter_diagnoses
)
UNION ALL SELECT 'encounter_procedures', 'encounter_id', 'encounters', $orphan_figures
FROM (
    SELECT encounter_id AS v, v IN (SELECT encounter_id FROM encounters) AS found
    FROM encounter_procedures
)
UNION ALL SELECT 'encounter_procedures', 'procedure_id', 'procedure_codes', $orphan_figures
FROM (
    SELECT procedure_id AS v, v IN (SELECT procedure_id FROM procedure_codes) AS found
    FROM encounter_procedures
)
UNION ALL SELECT 'billing', 'encounter_id', 'encounters', $orphan_figures
FROM (
    SELECT encounter_id AS v, v IN (SELECT encounter_id FROM encounters) AS found
    FROM billing
)
