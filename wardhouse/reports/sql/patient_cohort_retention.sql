WITH visits AS (
    SELECT patient_id, visit_day,
        date_trunc('month', min(visit_day) OVER (PARTITION BY patient_id))::DATE AS cohort_month
    FROM ($visit_days)
), grid AS (
    SELECT
        cohort_month,
        unnest(generate_series(
            0, date_diff('month', cohort_month, (SELECT max(visit_day) FROM visits))
        ))::INT AS months_since,
        count(DISTINCT patient_id) AS cohort_size
    FROM visits
    GROUP BY cohort_month
)
SELECT grid.*, count(DISTINCT patient_id) AS active_patients,
    count(DISTINCT patient_id) / cohort_size AS retention
FROM grid
LEFT JOIN visits AS v ON v.cohort_month = grid.cohort_month
    AND date_diff('month', v.cohort_month, visit_day) = months_since
GROUP BY grid.cohort_month, months_since, cohort_size
