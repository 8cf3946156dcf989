SELECT * FROM patients WHERE COLUMNS(*) IS NOT NULL
