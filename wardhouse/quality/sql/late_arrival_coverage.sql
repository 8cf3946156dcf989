WITH arrivals AS (
    SELECT 'encounter_diagnoses' AS table_name, encounter_id, arrived_at FROM encounter_diagnoses
    UNION ALL SELECT 'encounter_procedures', encounter_id, arrived_at FROM encounter_procedures
    UNION ALL SELECT 'billing', encounter_id, arrived_at FROM billing
), lags AS (
    SELECT table_name, encounter_id, arrivals.arrived_at::DATE - encounter_date::DATE AS lag
    FROM arrivals JOIN encounters USING (encounter_id)
    WHERE encounter_date IS NOT NULL
), grid AS (
    SELECT table_name, unnest([7, 14, 30]) AS window_days
    FROM (VALUES ('encounter_diagnoses'), ('encounter_procedures'), ('billing')) AS t (table_name)
)
SELECT
    table_name,
    window_days,
    count(lag) AS row_count,
    count(*) FILTER (lag > window_days) AS missed_rows,
    count(DISTINCT encounter_id) FILTER (lag > window_days) AS missed_encounters,
    1 - missed_rows / nullif(row_count, 0) AS covered_share,
    max(lag)::INT AS max_lag_days
FROM grid LEFT JOIN lags USING (table_name)
GROUP BY table_name, window_days
