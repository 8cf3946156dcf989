SELECT
    encounter_id,
    [reason FOR reason IN [
        if(encounter_date IS NULL, 'date', NULL),
        if(encounter_type IS NULL, 'type', NULL),
        if(patient.patient_id IS NULL, 'patient', NULL),
        if(d.department_id IS NULL, 'department', NULL),
        if(p.first_name IS NULL OR p.last_name IS NULL OR credential IS NULL, 'provider', NULL),
        if(p.provider_id IS NOT NULL AND s.specialty_id IS NULL, 'specialty', NULL)
    ] IF reason IS NOT NULL] AS reasons,
    (SELECT count(*) FROM billing AS b WHERE b.encounter_id = e.encounter_id) AS claim_count,
    (
        SELECT ifnull(sum(b.allowed_amount), 0) FROM billing AS b
        WHERE b.encounter_id = e.encounter_id
    )::DECIMAL(22, 2) AS allowed_amount
FROM encounters AS e
LEFT JOIN ($complete_patients) AS patient ON patient.patient_id = e.patient_id
LEFT JOIN (FROM departments WHERE COLUMNS(*) IS NOT NULL) AS d ON d.department_id = e.department_id
LEFT JOIN providers AS p ON p.provider_id = e.provider_id
LEFT JOIN (FROM specialties WHERE COLUMNS(*) IS NOT NULL) AS s ON s.specialty_id = p.specialty_id
WHERE encounter_id NOT IN (SELECT encounter_id FROM ($facts))
