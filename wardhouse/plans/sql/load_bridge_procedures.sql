-- All columns but the surrogate key.
SELECT encounter_id, procedure_id,
    strftime(min(procedure_date), '%Y%m%d')::INT AS procedure_date_key
FROM ($usable_procedure_links)
GROUP BY ALL
