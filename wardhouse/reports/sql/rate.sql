-- hits over total to four decimals, halves going up, in whole numbers throughout.
CAST((20000 * hits + total) // nullif(2 * total, 0) * 0.0001 AS DECIMAL(5, 4))
