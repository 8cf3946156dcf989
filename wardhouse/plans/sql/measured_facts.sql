SELECT
    f.*,
    (SELECT count(*) FROM encounter_diagnoses AS c WHERE c.encounter_id = f.encounter_id)::INT
        AS diagnosis_count,
    (SELECT count(*) FROM encounter_procedures AS c WHERE c.encounter_id = f.encounter_id)::INT
        AS procedure_count,
    (SELECT ifnull(sum(claim_amount), 0) FROM billing AS c WHERE c.encounter_id = f.encounter_id)
        ::DECIMAL(12, 2) AS total_claim_amount,
    (SELECT ifnull(sum(allowed_amount), 0) FROM billing AS c WHERE c.encounter_id = f.encounter_id)
        ::DECIMAL(12, 2) AS total_allowed_amount,
    EXISTS (FROM billing AS c WHERE c.encounter_id = f.encounter_id) AS has_billing
FROM ($facts) AS f
