CASE
    WHEN age_years >= 65 THEN '65+'
    WHEN age_years >= 50 THEN '50-64'
    WHEN age_years >= 35 THEN '35-49'
    WHEN age_years >= 18 THEN '18-34'
    WHEN age_years IS NOT NULL THEN '0-17'
END
