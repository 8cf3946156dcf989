SELECT *
FROM encounter_procedures
JOIN (FROM procedure_codes WHERE COLUMNS(*) IS NOT NULL) USING (procedure_id)
WHERE encounter_id IN (SELECT encounter_id FROM ($facts))
