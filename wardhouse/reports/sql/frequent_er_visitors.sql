WITH visits AS (FROM ($visit_days) WHERE encounter_type = 'ER'), counted AS (
    SELECT *, (
        SELECT count(*) FROM visits AS other
        WHERE other.patient_id = v.patient_id
            AND other.visit_day BETWEEN v.visit_day - 364 AND v.visit_day
    ) AS recent
    FROM visits AS v
)
SELECT
    patient_id,
    min(visit_day) FILTER (recent >= 4) AS first_reached,
    max(recent) AS peak_visits,
    first(visit_day ORDER BY recent DESC, visit_day) AS peak_day,
    count(*) AS total_visits
FROM counted
GROUP BY patient_id
HAVING peak_visits >= 4
