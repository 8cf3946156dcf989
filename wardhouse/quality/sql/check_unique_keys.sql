SELECT 'specialties' AS table_name, 'specialty_id' AS rule, $repeat_figures
FROM (SELECT specialty_id AS v FROM specialties)
UNION ALL SELECT 'departments', 'department_id', $repeat_figures
FROM (SELECT department_id AS v FROM departments)
UNION ALL SELECT 'diagnosis_codes', 'diagnosis_id', $repeat_figures
FROM (SELECT diagnosis_id AS v FROM diagnosis_codes)
UNION ALL SELECT 'procedure_codes', 'procedure_id', $repeat_figures
FROM (SELECT procedure_id AS v FROM procedure_codes)
UNION ALL SELECT 'patients', 'patient_id', $repeat_figures
FROM (SELECT patient_id AS v FROM patients)
UNION ALL SELECT 'providers', 'provider_id', $repeat_figures
FROM (SELECT provider_id AS v FROM providers)
UNION ALL SELECT 'encounters', 'encounter_id', $repeat_figures
FROM (SELECT encounter_id AS v FROM encounters)
UNION ALL SELECT 'encounter_diagnoses', 'encounter_diagnosis_id', $repeat_figures
FROM (SELECT encounter_diagnosis_id AS v FROM encounter_diagnoses)
UNION ALL SELECT 'encounter_procedures', 'encounter_procedure_id', $repeat_figures
FROM (SELECT encounter_procedure_id AS v FROM encounter_procedures)
UNION ALL SELECT 'billing', 'billing_id', $repeat_figures
FROM (SELECT billing_id AS v FROM billing)
UNION ALL SELECT 'patient_changes', 'change_id', $repeat_figures
FROM (SELECT change_id AS v FROM patient_changes)
UNION ALL SELECT 'encounter_changes', 'change_id', $repeat_figures
FROM (SELECT change_id AS v FROM encounter_changes)
UNION ALL SELECT 'patients', 'mrn', $repeat_figures
FROM (SELECT mrn AS v FROM patients)
UNION ALL SELECT 'diagnosis_codes', 'icd10_code', $repeat_figures
FROM (SELECT icd10_code AS v FROM diagnosis_codes)
UNION ALL SELECT 'procedure_codes', 'cpt_code', $repeat_figures
FROM (SELECT cpt_code AS v FROM procedure_codes)
UNION ALL SELECT 'encounter_diagnoses', 'encounter_id,diagnosis_id', $repeat_figures
FROM (SELECT encounter_id || ',' || diagnosis_id AS v FROM encounter_diagnoses)
UNION ALL SELECT 'encounter_procedures', 'encounter_id,procedure_id', $repeat_figures
FROM (SELECT encounter_id || ',' || procedure_id AS v FROM encounter_procedures)
