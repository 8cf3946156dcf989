WITH RECURSIVE normalized AS (
    SELECT patient_id, date_of_birth,
        nullif(lower(trim(mrn, ' ')), '') AS mrn,
        nullif(lower(trim(first_name, ' ')), '') AS first_name,
        nullif(lower(trim(last_name, ' ')), '') AS last_name
    FROM patients
), matches (one, other) AS (
    SELECT a.patient_id, b.patient_id FROM normalized AS a JOIN normalized AS b USING (mrn)
    UNION
    SELECT a.patient_id, b.patient_id
    FROM normalized AS a JOIN normalized AS b USING (first_name, last_name, date_of_birth)
), reach (patient_id, reached) AS (
    SELECT patient_id, patient_id FROM patients
    UNION
    SELECT patient_id, other FROM reach JOIN matches ON one = reached
)
SELECT patient_id, min(reached) AS person_id, count(*) AS registrations FROM reach GROUP BY ALL
