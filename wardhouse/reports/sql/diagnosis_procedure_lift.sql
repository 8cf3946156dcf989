WITH pairs AS ($linked_pairs), diagnoses AS (
    SELECT diagnosis_id, count(DISTINCT encounter_id) AS diagnosis_encounters
    FROM pairs GROUP BY ALL
), procedures AS (
    SELECT procedure_id, count(DISTINCT encounter_id) AS procedure_encounters
    FROM pairs GROUP BY ALL
)
SELECT
    diagnosis_id, procedure_id, encounter_count, diagnosis_encounters, procedure_encounters,
    encounter_count / diagnosis_encounters AS confidence,
    confidence / (procedure_encounters / (SELECT count(DISTINCT encounter_id) FROM pairs)) AS lift
FROM ($linked_pair_counts) JOIN diagnoses USING (diagnosis_id) JOIN procedures USING (procedure_id)
WHERE encounter_count >= 5
