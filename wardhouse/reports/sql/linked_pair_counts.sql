SELECT diagnosis_id, procedure_id, count(*) AS encounter_count FROM ($linked_pairs) GROUP BY ALL
