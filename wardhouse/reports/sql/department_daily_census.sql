SELECT
    department_id,
    census_date,
    count(*) FILTER (census_date = encounter_date::DATE) AS admissions,
    count(*) FILTER (census_date = discharge_date::DATE) AS discharges,
    count(*) FILTER (census_date < discharge_date::DATE) AS occupied,
    CASE WHEN capacity > 0 THEN occupied / capacity END AS utilization
FROM (
    SELECT *,
        unnest(generate_series(encounter_date::DATE, discharge_date::DATE, INTERVAL 1 DAY))::DATE
            AS census_date
    FROM encounters JOIN departments USING (department_id)
    WHERE encounter_type = 'Inpatient' AND discharge_date >= encounter_date
)
GROUP BY department_id, census_date, capacity
