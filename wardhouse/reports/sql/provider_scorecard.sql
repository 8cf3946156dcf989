WITH volume AS (
    SELECT provider_id, count(*) AS visits, count(DISTINCT patient_id) AS people
    FROM encounters GROUP BY ALL
), revenue AS (
    SELECT provider_id, sum(allowed_amount) AS amount
    FROM encounters JOIN billing USING (encounter_id) GROUP BY ALL
), outcomes AS (
    SELECT provider_id, count(*) AS total, count(*) FILTER (readmitted) AS hits
    FROM ($discharged_stays) GROUP BY ALL
)
SELECT
    provider_id,
    specialty_id,
    ifnull(visits, 0) AS total_encounters,
    ifnull(people, 0) AS unique_patients,
    ifnull(amount, 0)::DECIMAL(22, 2) AS total_allowed_amount,
    ifnull(total, 0) AS stays,
    ifnull(hits, 0) AS readmitted,
    $rate AS readmission_rate,
    rank() OVER (PARTITION BY specialty_id ORDER BY ifnull(amount, 0) DESC) AS revenue_rank
FROM providers
LEFT JOIN volume USING (provider_id)
LEFT JOIN revenue USING (provider_id)
LEFT JOIN outcomes USING (provider_id)
