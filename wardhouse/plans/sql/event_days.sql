SELECT encounter_date::DATE AS event_day FROM encounters
UNION SELECT discharge_date::DATE FROM encounters
UNION SELECT claim_date FROM billing
UNION SELECT procedure_date FROM encounter_procedures
