-- Every value of every source table as text, with its table and column.
SELECT 'specialties' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM specialties)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'departments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM departments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'diagnosis_codes', * FROM (SELECT COLUMNS(*)::VARCHAR FROM diagnosis_codes)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'procedure_codes', * FROM (SELECT COLUMNS(*)::VARCHAR FROM procedure_codes)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'patients', * FROM (SELECT COLUMNS(*)::VARCHAR FROM patients)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'providers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM providers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'encounters', * FROM (SELECT COLUMNS(*)::VARCHAR FROM encounters)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'encounter_diagnoses', * FROM (SELECT COLUMNS(*)::VARCHAR FROM encounter_diagnoses)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'encounter_procedures', * FROM (SELECT COLUMNS(*)::VARCHAR FROM encounter_procedures)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'billing', * FROM (SELECT COLUMNS(*)::VARCHAR FROM billing)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'patient_changes', * FROM (SELECT COLUMNS(*)::VARCHAR FROM patient_changes)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'encounter_changes', * FROM (SELECT COLUMNS(*)::VARCHAR FROM encounter_changes)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
