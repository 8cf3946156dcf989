-- Over a column v of key values.
count(v) AS rows_checked,
len([n FOR n IN ifnull(map_values(histogram(v)), []) IF n > 1]) AS repeated_values,
count(v) - count(DISTINCT v) AS violation_count
