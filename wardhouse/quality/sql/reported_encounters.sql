SELECT *, encounter_id IN (SELECT encounter_id FROM ($facts)) AS is_fact
FROM ($specialty_encounters)
