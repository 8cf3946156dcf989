SELECT
    patient_id,
    ifnull(encounter_count, 0) AS encounter_count,
    ifnull(inpatient_count, 0) AS inpatient_count,
    ifnull(er_count, 0) AS er_count,
    ifnull(inpatient_days, 0)::BIGINT AS inpatient_days,
    ifnull(provider_count, 0) AS provider_count,
    (
        SELECT count(DISTINCT diagnosis_id)
        FROM encounters JOIN encounter_diagnoses USING (encounter_id)
        WHERE encounters.patient_id = patients.patient_id
    ) AS diagnosis_count,
    first_day,
    last_day,
    ifnull(cost, 0)::DECIMAL(22, 2) AS total_allowed_amount
FROM patients LEFT JOIN ($patient_use) USING (patient_id)
