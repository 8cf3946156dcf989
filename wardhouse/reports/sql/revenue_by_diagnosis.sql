WITH totals AS (
    SELECT encounter_id, (ifnull(sum(allowed_amount), 0) * 100)::BIGINT AS cents
    FROM billing WHERE encounter_id IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT
        diagnosis_id,
        cents,
        count(*) OVER (PARTITION BY encounter_id) AS ways,
        sign(cents) * (abs(cents) // ways) AS quotient,
        row_number() OVER (PARTITION BY encounter_id ORDER BY diagnosis_id) = 1 AS is_lowest
    FROM totals
    LEFT JOIN (
        SELECT DISTINCT encounter_id, diagnosis_id FROM encounter_diagnoses
        WHERE diagnosis_id IS NOT NULL
    ) USING (encounter_id)
)
SELECT
    diagnosis_id,
    count(*) AS encounter_count,
    (sum(quotient + if(is_lowest, cents - quotient * ways, 0))::BIGINT * 0.01)::DECIMAL(22, 2)
        AS allocated_amount,
    (sum(cents)::BIGINT * 0.01)::DECIMAL(22, 2) AS involved_amount
FROM shares
GROUP BY diagnosis_id
