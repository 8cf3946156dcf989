WITH states AS (
    SELECT *, (mrn, first_name, last_name, date_of_birth, gender) AS state
    FROM (FROM ($complete_patients) UNION ALL BY NAME FROM ($valid_patient_changes))
    QUALIFY row_number() OVER (PARTITION BY patient_id, changed_at ORDER BY change_id DESC) = 1
), versions AS (
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY patient_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    patient_id,
    (row_number() OVER life)::INT AS version,
    mrn, first_name, last_name, date_of_birth, gender,
    changed_at AS valid_from,
    lead(changed_at) OVER life AS valid_to,
    valid_to IS NULL AS is_current
FROM versions
WINDOW life AS (PARTITION BY patient_id ORDER BY changed_at NULLS FIRST)
