SELECT specialty_name, total AS inpatient_discharges, hits AS readmitted_in_30d,
    $rate AS readmission_rate
FROM (
    SELECT specialty_name, count(*) AS total, count(*) FILTER (readmitted) AS hits
    FROM ($flagged_stays) JOIN ($specialty_encounters) USING (encounter_id)
    GROUP BY ALL
)
ORDER BY readmission_rate DESC, specialty_name NULLS LAST
