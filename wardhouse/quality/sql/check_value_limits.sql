WITH text_limits (table_names, column_name, max_length) AS (
    VALUES
    (['patients', 'patient_changes', 'providers'], 'first_name', 100),
    (['patients', 'patient_changes', 'providers'], 'last_name', 100),
    (['patients', 'patient_changes'], 'gender', 1),
    (['patients', 'patient_changes'], 'mrn', 20),
    (['providers'], 'credential', 20),
    (['specialties'], 'specialty_name', 100),
    (['specialties'], 'specialty_code', 10),
    (['departments'], 'department_name', 100),
    (['diagnosis_codes'], 'icd10_code', 10),
    (['diagnosis_codes'], 'icd10_description', 200),
    (['procedure_codes'], 'cpt_code', 10),
    (['procedure_codes'], 'cpt_description', 200),
    (['encounters', 'encounter_changes'], 'encounter_type', 50),
    (['billing'], 'claim_status', 50)
), totals AS (
    SELECT abs(sum(claim_amount)) AS claimed, abs(sum(allowed_amount)) AS allowed
    FROM billing WHERE encounter_id IS NOT NULL GROUP BY encounter_id
), figures (table_name, column_name, values_checked, violation_count, largest) AS (
    SELECT table_name, column_name, count(value), count(*) FILTER (length(value) > max_length),
        max(length(value))
    FROM (SELECT unnest(table_names) AS table_name, column_name, max_length FROM text_limits)
    LEFT JOIN ($source_cells) USING (table_name, column_name)
    GROUP BY table_name, column_name
    UNION ALL SELECT 'departments', 'floor', count(floor),
        count(floor) - count(TRY_CAST(floor AS SMALLINT)), max(abs(floor::BIGINT))
    FROM departments
    UNION ALL SELECT 'billing', 'claim_amount', count(claimed),
        count(*) FILTER (claimed >= 10000000000), max(claimed)
    FROM totals
    UNION ALL SELECT 'billing', 'allowed_amount', count(allowed),
        count(*) FILTER (allowed >= 10000000000), max(allowed)
    FROM totals
)
SELECT * REPLACE (largest::DECIMAL(22, 2) AS largest) FROM figures
