SELECT
    make_date(year(encounter_date), month(encounter_date), 1) AS month_start,
    specialty_name,
    encounter_type,
    count(*) AS total_encounters,
    count(DISTINCT patient_id) AS unique_patients
FROM ($specialty_encounters)
GROUP BY ALL
ORDER BY ALL NULLS LAST
