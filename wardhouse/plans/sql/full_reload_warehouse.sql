WITH counts (table_name, row_count, source_rows, usable_rows) AS (
    SELECT 'dim_patient', count(*), (SELECT count(*) FROM patients), count(*)
    FROM ($complete_patients)
    UNION ALL SELECT 'dim_provider', count(*), (SELECT count(*) FROM providers), count(*)
    FROM providers WHERE COLUMNS(* EXCLUDE (specialty_id, department_id)) IS NOT NULL
    UNION ALL SELECT 'dim_specialty', count(*), (SELECT count(*) FROM specialties), count(*)
    FROM specialties WHERE COLUMNS(*) IS NOT NULL
    UNION ALL SELECT 'dim_department', count(*), (SELECT count(*) FROM departments), count(*)
    FROM departments WHERE COLUMNS(*) IS NOT NULL
    UNION ALL SELECT 'dim_diagnosis', count(*), (SELECT count(*) FROM diagnosis_codes), count(*)
    FROM diagnosis_codes WHERE COLUMNS(*) IS NOT NULL
    UNION ALL SELECT 'dim_procedure', count(*), (SELECT count(*) FROM procedure_codes), count(*)
    FROM procedure_codes WHERE COLUMNS(*) IS NOT NULL
    UNION ALL SELECT 'dim_encounter_type', count(DISTINCT encounter_type), 0, 0 FROM encounters
    UNION ALL SELECT 'dim_date', count(*), 0, 0 FROM ($load_dim_date)
    UNION ALL SELECT 'fact_encounters', count(*), (SELECT count(*) FROM encounters), count(*)
    FROM ($facts)
    UNION ALL SELECT 'bridge_encounter_diagnoses', count(DISTINCT (encounter_id, diagnosis_id)),
        (SELECT count(*) FROM encounter_diagnoses), count(*)
    FROM ($usable_diagnosis_links)
    UNION ALL SELECT 'bridge_encounter_procedures', count(DISTINCT (encounter_id, procedure_id)),
        (SELECT count(*) FROM encounter_procedures), count(*)
    FROM ($usable_procedure_links)
    UNION ALL SELECT 'fact_diag_proc_pairs', count(*), 0, 0 FROM ($load_pair_counts)
)
SELECT table_name, row_count, source_rows - usable_rows AS rejected_rows FROM counts
