WITH broken (rule, row_id, encounter_id, one_day, other_day) AS (
    SELECT 'discharge_before_start', encounter_id, encounter_id, discharge_date::DATE,
        encounter_date::DATE
    FROM encounters WHERE discharge_date < encounter_date
    UNION ALL
    SELECT 'start_before_birth', encounter_id, encounter_id, encounter_date::DATE, date_of_birth
    FROM encounters JOIN patients USING (patient_id) WHERE encounter_date::DATE < date_of_birth
    UNION ALL
    SELECT 'procedure_before_start', encounter_procedure_id, encounter_id, procedure_date,
        encounter_date::DATE
    FROM encounter_procedures JOIN encounters USING (encounter_id)
    WHERE procedure_date < encounter_date::DATE
    UNION ALL
    SELECT 'procedure_after_discharge', encounter_procedure_id, encounter_id, procedure_date,
        discharge_date::DATE
    FROM encounter_procedures JOIN encounters USING (encounter_id)
    WHERE procedure_date > discharge_date::DATE
    UNION ALL
    SELECT 'claim_before_start', billing_id, encounter_id, claim_date, encounter_date::DATE
    FROM billing JOIN encounters USING (encounter_id) WHERE claim_date < encounter_date::DATE
)
SELECT rule, row_id, encounter_id, abs(one_day - other_day)::INT AS days_off FROM broken
