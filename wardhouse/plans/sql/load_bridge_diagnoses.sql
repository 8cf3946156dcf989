-- All columns but the surrogate key.
SELECT encounter_id, diagnosis_id,
    first(diagnosis_sequence ORDER BY encounter_diagnosis_id) AS diagnosis_sequence
FROM ($usable_diagnosis_links)
GROUP BY ALL
