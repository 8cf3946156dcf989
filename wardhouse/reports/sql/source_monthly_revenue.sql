SELECT
    strftime(claim_date, '%Y-%m') AS month,
    specialty_name AS speciality,
    sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed_amount
FROM billing JOIN ($specialty_encounters) USING (encounter_id)
GROUP BY ALL
ORDER BY month NULLS LAST, total_allowed_amount DESC NULLS FIRST, speciality NULLS FIRST
