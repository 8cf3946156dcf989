WITH persons AS ($link_duplicate_patients)
SELECT stay.encounter_id, stay.patient_id, person_id, back.encounter_id AS return_encounter_id,
    back.encounter_date AS return_date
FROM (FROM ($discharged_stays) JOIN persons USING (patient_id)) AS stay
JOIN (FROM encounters JOIN persons USING (patient_id)) AS back USING (person_id)
WHERE NOT readmitted
    AND back.encounter_date > stay.discharge_date
    AND back.encounter_date <= stay.discharge_date + INTERVAL 720 HOURS
QUALIFY row_number() OVER (
    PARTITION BY stay.encounter_id ORDER BY back.encounter_date, back.encounter_id
) = 1
