WITH main AS (
    SELECT encounter_id, left(upper(trim(icd10_code, ' ')), 3) AS category
    FROM encounter_diagnoses JOIN diagnosis_codes USING (diagnosis_id)
    WHERE diagnosis_sequence IS NOT NULL AND icd10_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY encounter_id ORDER BY diagnosis_sequence, encounter_diagnosis_id
    ) = 1
)
SELECT category, total AS stays, hits AS readmitted, $rate AS readmission_rate
FROM (
    SELECT category, count(*) AS total, count(*) FILTER (readmitted) AS hits
    FROM ($discharged_stays) LEFT JOIN main USING (encounter_id)
    GROUP BY ALL
)
