WITH RECURSIVE stays AS (
    FROM encounters
    WHERE encounter_type = 'Inpatient' AND patient_id IS NOT NULL
        AND discharge_date >= encounter_date
), linked AS (
    SELECT s.*, n.encounter_id AS next_encounter_id
    FROM stays AS s
    LEFT JOIN stays AS n ON n.patient_id = s.patient_id
        AND n.encounter_date > s.discharge_date
        AND n.encounter_date <= s.discharge_date + INTERVAL 720 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY s.encounter_id ORDER BY n.encounter_date, n.encounter_id
    ) = 1
), walk (origin, reached, steps) AS (
    SELECT encounter_id, encounter_id, 0 FROM linked
    UNION ALL
    SELECT origin, next_encounter_id, steps + 1
    FROM walk JOIN linked ON encounter_id = reached
    WHERE next_encounter_id IS NOT NULL
)
SELECT
    s.encounter_id, s.patient_id, s.next_encounter_id,
    reached AS last_encounter_id,
    steps AS readmissions_ahead,
    (final.discharge_date::DATE - s.encounter_date::DATE)::INT AS chain_days
FROM walk
JOIN linked AS s ON s.encounter_id = origin
JOIN linked AS final ON final.encounter_id = reached
WHERE final.next_encounter_id IS NULL
