-- Every inpatient stay, and whether a return follows it by exact times.
SELECT *, EXISTS (
    FROM encounters AS later
    WHERE later.patient_id = stay.patient_id
        AND epoch_us(later.encounter_date) - epoch_us(stay.discharge_date)
            BETWEEN 1 AND 720 * 3600000000
) AS readmitted
FROM encounters AS stay
WHERE encounter_type = 'Inpatient'
