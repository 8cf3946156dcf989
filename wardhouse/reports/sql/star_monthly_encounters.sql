SELECT
    $month_parts,
    specialty_name,
    encounter_type AS encounter_type_name,
    count(*) AS total_encounters,
    count(DISTINCT patient_id) AS unique_patients
FROM ($facts)
GROUP BY ALL
ORDER BY ALL
