FROM ($flagged_stays) WHERE patient_id IS NOT NULL AND discharge_date IS NOT NULL
