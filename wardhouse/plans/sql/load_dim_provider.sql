-- All columns but the surrogate key.
SELECT provider_id, first_name, last_name, concat(first_name, ' ', last_name) AS provider_name,
    credential
FROM providers
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND credential IS NOT NULL
