WITH links AS (
    SELECT encounter_id, 'diagnosis' AS kind, diagnosis_id AS id FROM encounter_diagnoses
    UNION
    SELECT encounter_id, 'procedure', procedure_id FROM encounter_procedures
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY kind, id) AS item
    FROM (FROM links WHERE COLUMNS(*) IS NOT NULL)
), threshold AS (
    SELECT greatest(5, count(DISTINCT encounter_id) / 1000) FROM numbered
), singles AS (
    SELECT encounter_id, item FROM numbered
    QUALIFY count(*) OVER (PARTITION BY item) >= (FROM threshold)
), twos AS (
    SELECT encounter_id, [a.item, b.item] AS items
    FROM singles AS a JOIN singles AS b USING (encounter_id) WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.item, b.item) >= (FROM threshold)
), threes AS (
    SELECT encounter_id, list_append(twos.items, item) AS items
    FROM twos JOIN singles USING (encounter_id) WHERE twos.items[2] < item
    QUALIFY count(*) OVER (PARTITION BY twos.items, item) >= (FROM threshold)
), fours AS (
    SELECT encounter_id, list_append(threes.items, item) AS items
    FROM threes JOIN singles USING (encounter_id) WHERE threes.items[3] < item
    QUALIFY count(*) OVER (PARTITION BY threes.items, item) >= (FROM threshold)
), members AS (
    SELECT items, unnest(items) AS item, count(*) AS encounter_count
    FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
    GROUP BY items
)
SELECT
    ifnull(list(id ORDER BY id) FILTER (kind = 'diagnosis'), []) AS diagnosis_ids,
    ifnull(list(id ORDER BY id) FILTER (kind = 'procedure'), []) AS procedure_ids,
    encounter_count
FROM members JOIN (SELECT DISTINCT item, kind, id FROM numbered) USING (item)
GROUP BY items, encounter_count
