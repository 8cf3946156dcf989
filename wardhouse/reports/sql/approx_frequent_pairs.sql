SELECT diagnosis_id, procedure_id, encounter_count AS approx_count,
    (sum(encounter_count) OVER ())::BIGINT AS total_pairs
FROM ($linked_pair_counts)
QUALIFY encounter_count * 2000 >= total_pairs
