-- All columns but the surrogate key.
SELECT patient_id, mrn, first_name, last_name, date_of_birth, gender, age_years, age_group
FROM (FROM ($patient_ages) WHERE COLUMNS(*) IS NOT NULL)
