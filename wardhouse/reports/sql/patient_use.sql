SELECT
    patient_id,
    count(*) AS encounter_count,
    count(*) FILTER (encounter_type = 'Inpatient') AS inpatient_count,
    count(*) FILTER (encounter_type = 'ER') AS er_count,
    sum(greatest(discharge_date::DATE - encounter_date::DATE, 0))
        FILTER (encounter_type = 'Inpatient') AS inpatient_days,
    count(DISTINCT provider_id) AS provider_count,
    min(encounter_date)::DATE AS first_day,
    max(encounter_date)::DATE AS last_day,
    sum((SELECT sum(allowed_amount) FROM billing WHERE billing.encounter_id = e.encounter_id))
        AS cost
FROM encounters AS e
WHERE patient_id IS NOT NULL
GROUP BY patient_id
