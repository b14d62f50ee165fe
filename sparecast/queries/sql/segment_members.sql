-- The parts of each segment.
SELECT freq_class, price_class, qty_class, has_substitute, assembly,
       list(DISTINCT part_id ORDER BY part_id) AS part_ids, count(DISTINCT part_id) AS n_parts
FROM $trimmed_rows
WHERE COLUMNS(['freq_class', 'price_class', 'qty_class', 'has_substitute', 'assembly']) IS NOT NULL
GROUP BY ALL
