WITH steps AS (
    SELECT department_id, unnest([encounter_date, discharge_date]) AS moment,
        unnest([1, -1]) AS step
    FROM encounters
    WHERE discharge_date > encounter_date
), levels AS (
    SELECT department_id, moment, sum(sum(step)) OVER timeline AS present,
        epoch_us(lead(moment) OVER timeline) - epoch_us(moment) AS microseconds
    FROM steps
    GROUP BY department_id, moment
    WINDOW timeline AS (PARTITION BY department_id ORDER BY moment)
)
SELECT
    department_id,
    capacity,
    ifnull(max(present), 0)::BIGINT AS peak_present,
    first(moment ORDER BY present DESC, moment) AS peak_at,
    CASE WHEN capacity >= 0
        THEN ifnull(sum(microseconds) FILTER (present > capacity), 0) / 3.6e9
    END AS hours_over_capacity
FROM departments LEFT JOIN levels USING (department_id)
GROUP BY department_id, capacity
