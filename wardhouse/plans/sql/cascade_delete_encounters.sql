WITH marked AS (
    SELECT encounter_id, NOT EXISTS (
        FROM encounter_changes AS c WHERE c.encounter_id = f.encounter_id AND change_type = 'delete'
    ) AS survives
    FROM ($facts) AS f
), diagnoses AS (
    FROM ($load_bridge_diagnoses) JOIN marked USING (encounter_id)
), procedures AS (
    FROM ($load_bridge_procedures) JOIN marked USING (encounter_id)
), pairs AS (
    SELECT bool_or(survives) AS survives
    FROM diagnoses JOIN procedures USING (encounter_id, survives)
    GROUP BY diagnosis_id, procedure_id
), counts (table_name, rows_before, rows_deleted) AS (
    SELECT 'fact_encounters', count(*), count(*) FILTER (NOT survives) FROM marked
    UNION ALL
    SELECT 'bridge_encounter_diagnoses', count(*), count(*) FILTER (NOT survives) FROM diagnoses
    UNION ALL
    SELECT 'bridge_encounter_procedures', count(*), count(*) FILTER (NOT survives) FROM procedures
    UNION ALL
    SELECT 'fact_diag_proc_pairs', count(*), count(*) FILTER (NOT survives) FROM pairs
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
