SELECT
    encounter_id,
    readmitted AS source_flag,
    is_readmitted AS star_flag,
    CASE
        WHEN NOT is_fact THEN 'not_fact'
        WHEN stay.discharge_date IS NULL THEN 'undischarged'
        WHEN is_readmitted IS NULL THEN 'beyond_calendar'
        WHEN readmitted THEN 'source_only'
        ELSE 'star_only'
    END AS reason
FROM ($flagged_stays) AS stay
JOIN ($reported_encounters) USING (encounter_id)
LEFT JOIN ($star_readmission_flags) USING (encounter_id)
WHERE is_readmitted IS DISTINCT FROM readmitted
