-- All columns of document_likelihoods but the subword model's own score.
WITH tokens AS (
    SELECT doc_id, crc32(CAST(doc_id AS VARCHAR)) % 7 = 2 AS held_out,
        unnest(list_append(words, '')) AS token
    FROM ($document_words)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), training AS (
    SELECT CAST(coalesce(sum(seen), 0) AS BIGINT) AS total, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
    fsum(log10((coalesce(seen, 0) + 1) / (total + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), training
GROUP BY doc_id, held_out, total
