WITH bridged AS (
    SELECT DISTINCT encounter_id, diagnosis_id, procedure_id, icd10_code, cpt_code
    FROM ($usable_diagnosis_links) JOIN ($usable_procedure_links) USING (encounter_id)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY diagnosis_id, procedure_id) AS facts FROM bridged
)
SELECT
    icd10_code,
    cpt_code,
    encounter_count AS source_count,
    encounter_count - count(DISTINCT encounter_id) AS dropped_encounters,
    count(DISTINCT diagnosis_id || ',' || procedure_id) AS id_pairs,
    ifnull(max(facts), 0) AS star_count
FROM ($source_top_pairs) LEFT JOIN sized USING (icd10_code, cpt_code)
GROUP BY icd10_code, cpt_code, encounter_count
