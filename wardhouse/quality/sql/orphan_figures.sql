-- Over a column v of ids, and whether each was found in the parent table.
count(*) - count(v) AS null_count,
count(v) FILTER (NOT found) AS violation_count,
count(DISTINCT v) FILTER (NOT found) AS missing_ids
