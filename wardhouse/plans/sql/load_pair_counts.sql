SELECT diagnosis_id, procedure_id, count(*) AS encounter_count
FROM ($load_bridge_diagnoses) JOIN ($load_bridge_procedures) USING (encounter_id)
GROUP BY ALL
