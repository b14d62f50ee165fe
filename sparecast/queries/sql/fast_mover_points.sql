-- Each fast-moving part's distinct periods and quantities, and how many rows have them.
SELECT part_id, period_start, qty, count(*) AS copies
FROM $trimmed_rows
WHERE qty_class = 'FAST'
GROUP BY ALL
