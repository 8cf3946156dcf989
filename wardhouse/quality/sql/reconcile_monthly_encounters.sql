SELECT
    date_trunc('month', encounter_date)::DATE AS month_start,
    specialty_name,
    encounter_type,
    count(*) AS source_encounters,
    count(*) FILTER (is_fact) AS star_encounters,
    count(DISTINCT patient_id) AS source_patients,
    count(DISTINCT patient_id) FILTER (is_fact) AS star_patients,
    count(*) FILTER (NOT is_fact) AS dropped_encounters
FROM ($reported_encounters)
GROUP BY ALL
