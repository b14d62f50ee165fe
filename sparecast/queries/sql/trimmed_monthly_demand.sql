-- Each part's numbered months from its first demand on.
SELECT part_id, position, period_start, qty, freq_class, price_class, qty_class, has_substitute, assembly, n_trimmed
FROM $trimmed_rows
