SELECT
    billing_id, encounter_id, claim_amount, allowed_amount,
    first_value(billing_id) OVER same AS original_billing_id,
    (claim_date - first_value(claim_date) OVER same)::INT AS days_after,
    (row_number() OVER same)::INT AS copy_number
FROM billing
WHERE encounter_id IS NOT NULL AND claim_amount > 0
WINDOW same AS (PARTITION BY encounter_id, claim_amount ORDER BY claim_date NULLS LAST, billing_id)
QUALIFY copy_number > 1
