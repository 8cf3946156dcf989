WITH stays AS (
    SELECT
        s.patient_id,
        s.discharge_date,
        min(n.encounter_date) AS next_visit,
        min(n.encounter_date) FILTER (n.encounter_type = 'Inpatient') AS next_admission
    FROM ($discharged_stays) AS s
    LEFT JOIN encounters AS n ON n.patient_id = s.patient_id AND n.encounter_date > s.discharge_date
    GROUP BY s.encounter_id, s.patient_id, s.discharge_date
), counts AS (
    SELECT
        age_group, gender, window_days,
        count(*) AS total,
        count(*) FILTER (next_visit <= discharge_date + to_days(window_days)) AS hits,
        count(*) FILTER (next_admission <= discharge_date + to_days(window_days)) AS admitted
    FROM (SELECT *, unnest([7, 30, 90]) AS window_days FROM stays)
    JOIN ($patient_ages) USING (patient_id)
    WHERE date_of_birth IS NOT NULL
    GROUP BY ALL
)
SELECT age_group, gender, window_days, total AS stays, hits AS returned,
    admitted AS returned_inpatient, $rate AS return_rate
FROM counts
