SELECT DISTINCT *
FROM (FROM patient_changes WHERE COLUMNS(*) IS NOT NULL)
WHERE length(first_name) <= 100 AND length(last_name) <= 100
    AND length(gender) <= 1 AND length(mrn) <= 20
