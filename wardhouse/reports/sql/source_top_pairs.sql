SELECT icd10_code, cpt_code, count(*) AS encounter_count
FROM ($coded_pairs)
GROUP BY ALL
ORDER BY encounter_count DESC, icd10_code NULLS LAST, cpt_code NULLS LAST
LIMIT 20
