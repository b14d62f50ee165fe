-- One row per segment and part in it.
SELECT DISTINCT freq_class, price_class, qty_class, has_substitute, assembly, part_id
FROM $trimmed_rows
WHERE COLUMNS(['freq_class', 'price_class', 'qty_class', 'has_substitute', 'assembly']) IS NOT NULL
