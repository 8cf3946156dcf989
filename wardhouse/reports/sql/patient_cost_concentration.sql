WITH ranked AS (
    SELECT cost, row_number() OVER (ORDER BY cost DESC) AS place, count(*) OVER () AS patients,
        sum(cost) OVER () AS all_cost
    FROM ($patient_use)
    WHERE cost > 0
)
SELECT
    top_percent,
    count(*) AS patient_count,
    sum(cost)::DECIMAL(22, 2) AS allowed_amount,
    min(cost)::DECIMAL(22, 2) AS lowest_cost,
    sum(cost)::DOUBLE / max(all_cost)::DOUBLE AS cost_share
FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS top_percent FROM ranked)
WHERE (place - 1) * 100 < patients * top_percent
GROUP BY top_percent
