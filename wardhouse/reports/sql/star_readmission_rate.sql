SELECT specialty_name, hits AS readmissions, total AS inpatient_discharges,
    $rate AS readmission_rate
FROM (
    SELECT specialty_name, count(*) AS total, count(next_encounter_id) AS hits
    FROM ($star_readmission_flags) JOIN specialties USING (specialty_id)
    GROUP BY ALL
)
ORDER BY readmission_rate DESC, specialty_name
