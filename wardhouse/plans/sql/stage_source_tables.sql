WITH kept_specialties AS (
    SELECT specialty_id FROM specialties
    WHERE (length(specialty_name) > 100 OR length(specialty_code) > 10) IS NOT TRUE
), kept_departments AS (
    SELECT department_id FROM departments WHERE (length(department_name) > 100) IS NOT TRUE
), kept_diagnosis_codes AS (
    SELECT diagnosis_id FROM diagnosis_codes
    WHERE (length(icd10_code) > 10 OR length(icd10_description) > 200) IS NOT TRUE
), kept_procedure_codes AS (
    SELECT procedure_id FROM procedure_codes
    WHERE (length(cpt_code) > 10 OR length(cpt_description) > 200) IS NOT TRUE
), kept_patients AS (
    SELECT patient_id FROM patients AS p
    WHERE (length(first_name) > 100 OR length(last_name) > 100
            OR length(gender) > 1 OR length(mrn) > 20) IS NOT TRUE
        AND NOT EXISTS (FROM patients AS q WHERE q.mrn = p.mrn AND q.patient_id < p.patient_id)
), kept_providers AS (
    SELECT provider_id FROM providers
    WHERE (length(first_name) > 100 OR length(last_name) > 100
            OR length(credential) > 20) IS NOT TRUE
        AND (specialty_id IS NULL OR specialty_id IN (FROM kept_specialties))
        AND (department_id IS NULL OR department_id IN (FROM kept_departments))
), kept_encounters AS (
    SELECT encounter_id FROM encounters
    WHERE (length(encounter_type) > 50) IS NOT TRUE
        AND (patient_id IS NULL OR patient_id IN (FROM kept_patients))
        AND (provider_id IS NULL OR provider_id IN (FROM kept_providers))
        AND (department_id IS NULL OR department_id IN (FROM kept_departments))
), counts (table_name, rows_read, rows_written) AS (
    SELECT 'specialties', count(*), (SELECT count(*) FROM kept_specialties) FROM specialties
    UNION ALL
    SELECT 'departments', count(*), (SELECT count(*) FROM kept_departments) FROM departments
    UNION ALL SELECT 'diagnosis_codes', count(*), (SELECT count(*) FROM kept_diagnosis_codes)
    FROM diagnosis_codes
    UNION ALL SELECT 'procedure_codes', count(*), (SELECT count(*) FROM kept_procedure_codes)
    FROM procedure_codes
    UNION ALL SELECT 'patients', count(*), (SELECT count(*) FROM kept_patients) FROM patients
    UNION ALL SELECT 'providers', count(*), (SELECT count(*) FROM kept_providers) FROM providers
    UNION ALL SELECT 'encounters', count(*), (SELECT count(*) FROM kept_encounters) FROM encounters
    UNION ALL SELECT 'encounter_diagnoses', count(*), count(*) FILTER (
        (encounter_id IS NULL OR encounter_id IN (FROM kept_encounters))
        AND (diagnosis_id IS NULL OR diagnosis_id IN (FROM kept_diagnosis_codes))
    ) FROM encounter_diagnoses
    UNION ALL SELECT 'encounter_procedures', count(*), count(*) FILTER (
        (encounter_id IS NULL OR encounter_id IN (FROM kept_encounters))
        AND (procedure_id IS NULL OR procedure_id IN (FROM kept_procedure_codes))
    ) FROM encounter_procedures
    UNION ALL SELECT 'billing', count(*), count(*) FILTER (
        encounter_id IS NULL OR encounter_id IN (FROM kept_encounters)
    ) FROM billing
)
SELECT *, rows_read - rows_written AS rows_rejected FROM counts
