WITH stays AS (
    FROM encounters WHERE encounter_type = 'Inpatient' AND discharge_date > encounter_date
)
SELECT
    s.encounter_id,
    patient_id,
    earlier.encounter_id AS covering_encounter_id,
    earlier.discharge_date AS covered_until,
    s.discharge_date <= earlier.discharge_date AS contained
FROM stays AS s JOIN stays AS earlier USING (patient_id)
WHERE (earlier.encounter_date, earlier.encounter_id) < (s.encounter_date, s.encounter_id)
    AND s.encounter_date < earlier.discharge_date
QUALIFY row_number() OVER (
    PARTITION BY s.encounter_id ORDER BY earlier.discharge_date DESC, earlier.encounter_id
) = 1
