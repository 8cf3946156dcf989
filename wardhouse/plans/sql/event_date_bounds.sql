SELECT column_name, min(event_day) AS first_day, max(event_day) AS last_day
FROM (
    SELECT 'encounter_date' AS column_name, encounter_date::DATE AS event_day FROM encounters
    UNION ALL SELECT 'discharge_date', discharge_date::DATE FROM encounters
    UNION ALL SELECT 'claim_date', claim_date FROM billing
    UNION ALL SELECT 'procedure_date', procedure_date FROM encounter_procedures
)
WHERE event_day IS NOT NULL
GROUP BY column_name
