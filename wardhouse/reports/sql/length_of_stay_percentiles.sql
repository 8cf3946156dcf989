WITH lengths AS (
    SELECT specialty_name, encounter_type,
        list_sort(list(greatest(discharge_date::DATE - encounter_date::DATE, 0)::INT)) AS days
    FROM ($specialty_encounters)
    WHERE encounter_date IS NOT NULL AND discharge_date IS NOT NULL
    GROUP BY ALL
), figures AS (
    SELECT
        *,
        len(days) AS encounter_count,
        list_avg(days) AS mean_days,
        days[(len(days) * 50 + 99) // 100] AS p50_days,
        days[(len(days) * 90 + 99) // 100] AS p90_days,
        days[(len(days) * 99 + 99) // 100] AS p99_days,
        days[-1] AS max_days
    FROM lengths
)
SELECT * EXCLUDE (days), list_sum([greatest(d - p90_days, 0) FOR d IN days])::BIGINT AS excess_days
FROM figures
