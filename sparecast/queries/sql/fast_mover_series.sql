-- Each fast-moving part's periods and quantities in order.
SELECT part_id, count(*)::INT AS n_points,
       list(period_start ORDER BY position) AS periods, list(qty ORDER BY position) AS quantities
FROM $trimmed_rows
WHERE qty_class = 'FAST'
GROUP BY part_id
