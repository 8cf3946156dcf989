SELECT *, DATE '2026-02-28' AS as_of, $completed_years AS age_years, $age_group AS age_group
FROM patients
