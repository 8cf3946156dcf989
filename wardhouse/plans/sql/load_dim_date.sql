SELECT
    strftime(calendar_date, '%Y%m%d')::INT AS date_key,
    calendar_date,
    year(calendar_date)::SMALLINT AS year,
    quarter(calendar_date)::SMALLINT AS quarter,
    month(calendar_date)::SMALLINT AS month_number,
    strftime(calendar_date, '%b') AS month_name,
    day(calendar_date)::SMALLINT AS day_of_month,
    isodow(calendar_date)::SMALLINT AS day_of_week,
    weekofyear(calendar_date)::SMALLINT AS week_of_year,
    dayname(calendar_date) IN ('Saturday', 'Sunday') AS is_weekend
FROM (
    SELECT unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM ($event_days)
)
