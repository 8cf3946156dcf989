WITH claims AS (
    SELECT specialty_name, is_fact, ifnull(allowed_amount, 0) AS amount,
        strftime(claim_date, '%Y-%m') AS claimed, strftime(encounter_date, '%Y-%m') AS served,
        claimed IS DISTINCT FROM served AS moves
    FROM billing JOIN ($reported_encounters) USING (encounter_id)
), entries AS (
    SELECT claimed AS month, specialty_name, amount AS source_amount,
        if(is_fact, 0, amount) AS dropped_amount, if(is_fact AND moves, amount, 0) AS moved_out,
        0 AS moved_in, 0 AS star_amount
    FROM claims
    UNION ALL
    SELECT served, specialty_name, 0, 0, 0, if(moves, amount, 0), amount FROM claims WHERE is_fact
)
SELECT
    month,
    specialty_name,
    sum(source_amount)::DECIMAL(22, 2) AS source_amount,
    sum(dropped_amount)::DECIMAL(22, 2) AS dropped_amount,
    sum(moved_out)::DECIMAL(22, 2) AS moved_out,
    sum(moved_in)::DECIMAL(22, 2) AS moved_in,
    sum(star_amount)::DECIMAL(22, 2) AS star_amount
FROM entries
GROUP BY month, specialty_name
