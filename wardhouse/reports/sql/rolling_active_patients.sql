WITH visits AS ($visit_days), days AS (
    SELECT unnest(generate_series(min(visit_day), max(visit_day), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM visits
)
SELECT
    calendar_date,
    count(*) FILTER (visit_day = calendar_date) AS encounter_count,
    count(DISTINCT patient_id) FILTER (visit_day > calendar_date - 7) AS patients_7d,
    count(DISTINCT patient_id) FILTER (visit_day > calendar_date - 30) AS patients_30d,
    count(DISTINCT patient_id) AS patients_365d
FROM days LEFT JOIN visits ON visit_day BETWEEN calendar_date - 364 AND calendar_date
GROUP BY calendar_date
