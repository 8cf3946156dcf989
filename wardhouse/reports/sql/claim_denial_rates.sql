WITH claims AS (
    SELECT date_trunc('month', claim_date)::DATE AS month_start, specialty_name,
        ifnull(lower(trim(claim_status, ' ')), '') AS status, ifnull(allowed_amount, 0) AS amount
    FROM billing JOIN ($specialty_encounters) USING (encounter_id)
)
SELECT * EXCLUDE (hits, total), $rate AS denial_rate
FROM (
    SELECT
        month_start,
        specialty_name,
        count(*) AS claim_count,
        sum(if(status = 'paid', amount, 0))::DECIMAL(22, 2) AS paid_amount,
        sum(if(status = 'denied', amount, 0))::DECIMAL(22, 2) AS denied_amount,
        sum(if(status = 'pending', amount, 0))::DECIMAL(22, 2) AS pending_amount,
        sum(if(status IN ('paid', 'denied', 'pending'), 0, amount))::DECIMAL(22, 2) AS other_amount,
        count(*) FILTER (status = 'denied') AS hits,
        count(*) FILTER (status IN ('paid', 'denied')) AS total
    FROM claims
    GROUP BY ALL
)
