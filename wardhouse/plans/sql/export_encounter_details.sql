WITH diagnoses AS (
    SELECT encounter_id, list(icd10_code ORDER BY lowest, diagnosis_id) AS codes
    FROM (
        SELECT encounter_id, diagnosis_id, icd10_code, min(diagnosis_sequence) AS lowest
        FROM ($usable_diagnosis_links) GROUP BY ALL
    )
    GROUP BY ALL
), procedures AS (
    SELECT encounter_id, list(cpt_code ORDER BY procedure_id) AS codes
    FROM (SELECT DISTINCT encounter_id, procedure_id, cpt_code FROM ($usable_procedure_links))
    GROUP BY ALL
)
SELECT
    encounter_id, patient_id, encounter_date::DATE AS start_day, encounter_type, department_name,
    specialty_name, provider_name,
    ifnull(diagnoses.codes, []) AS icd10_codes,
    ifnull(procedures.codes, []) AS cpt_codes,
    total_allowed_amount::DECIMAL(22, 2) AS total_allowed_amount
FROM ($measured_facts)
LEFT JOIN diagnoses USING (encounter_id)
LEFT JOIN procedures USING (encounter_id)
