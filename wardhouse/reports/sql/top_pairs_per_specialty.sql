SELECT
    specialty_name,
    (row_number() OVER (
        PARTITION BY specialty_name ORDER BY count(*) DESC, icd10_code, cpt_code
    ))::INT AS position,
    icd10_code,
    cpt_code,
    count(*) AS encounter_count
FROM ($coded_pairs) JOIN ($specialty_encounters) USING (encounter_id)
WHERE specialty_name IS NOT NULL AND icd10_code IS NOT NULL AND cpt_code IS NOT NULL
GROUP BY specialty_name, icd10_code, cpt_code
QUALIFY position <= 20
