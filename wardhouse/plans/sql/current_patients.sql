-- Each patient as of the latest valid change, or else as registered.
SELECT patient_id, mrn, first_name, last_name, date_of_birth, gender, change_id AS last_change_id
FROM (FROM ($complete_patients) UNION ALL BY NAME FROM ($valid_patient_changes))
QUALIFY row_number() OVER (
    PARTITION BY patient_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
