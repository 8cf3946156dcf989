-- All columns but the surrogate key.
SELECT encounter_type AS encounter_type_name
FROM encounters
GROUP BY encounter_type
HAVING count(encounter_type) > 0
