WITH required (table_name, column_names) AS (
    VALUES
    ('patients', ['patient_id', 'first_name', 'last_name', 'date_of_birth', 'gender', 'mrn']),
    ('specialties', ['specialty_id', 'specialty_name', 'specialty_code']),
    ('departments', ['department_id', 'department_name', 'floor', 'capacity']),
    ('diagnosis_codes', ['diagnosis_id', 'icd10_code', 'icd10_description']),
    ('procedure_codes', ['procedure_id', 'cpt_code', 'cpt_description']),
    ('providers', ['provider_id', 'first_name', 'last_name', 'credential', 'specialty_id']),
    ('encounters', ['encounter_id', 'patient_id', 'provider_id', 'encounter_type',
        'encounter_date', 'department_id']),
    ('encounter_diagnoses', ['encounter_diagnosis_id', 'encounter_id', 'diagnosis_id',
        'diagnosis_sequence']),
    ('encounter_procedures', ['encounter_procedure_id', 'encounter_id', 'procedure_id'])
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS rows_checked,
    count(cells.column_name) - count(value) AS violation_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count
FROM (SELECT table_name, unnest(column_names) AS column_name FROM required)
LEFT JOIN ($source_cells) AS cells USING (table_name, column_name)
GROUP BY table_name, column_name
