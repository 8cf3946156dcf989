-- All columns but the surrogate key.
SELECT encounter_id, encounter_date_key, discharge_date_key, patient_id, provider_id, specialty_id,
    department_id, encounter_type AS encounter_type_name, diagnosis_count, procedure_count,
    total_claim_amount, total_allowed_amount, length_of_stay_days, has_billing
FROM ($measured_facts)
