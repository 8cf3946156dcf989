WITH earned AS (
    SELECT specialty_name, month_start, sum(total_allowed_amount) AS amount
    FROM ($measured_facts) GROUP BY ALL
), grid AS (
    SELECT specialty_name, unnest((
        SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM earned
    ))::DATE AS month_start
    FROM (SELECT DISTINCT specialty_name FROM earned)
), filled AS (
    SELECT specialty_name, month_start, ifnull(amount, 0)::DECIMAL(22, 2) AS allowed_amount
    FROM grid LEFT JOIN earned USING (specialty_name, month_start)
)
SELECT
    *,
    (allowed_amount - lag(allowed_amount, 1) OVER history)::DECIMAL(22, 2) AS change_on_month,
    (allowed_amount - lag(allowed_amount, 12) OVER history)::DECIMAL(22, 2) AS change_on_year,
    (sum(allowed_amount) OVER (
        PARTITION BY specialty_name, year(month_start) ORDER BY month_start
    ))::DECIMAL(22, 2) AS year_to_date,
    (rank() OVER (PARTITION BY month_start ORDER BY allowed_amount DESC))::INT AS revenue_rank
FROM filled
WINDOW history AS (PARTITION BY specialty_name ORDER BY month_start)
