-- The values of each class column, with their rows and parts.
WITH cells AS (
    SELECT part_id, is_slow_mover,
           unnest(['freq_class', 'price_class', 'qty_class', 'is_slow_mover', 'has_substitute']) AS attribute,
           unnest([freq_class, price_class, qty_class, is_slow_mover, has_substitute]) AS label
    FROM $trimmed_rows
)
SELECT attribute, label, count(*) AS n_rows, count(DISTINCT part_id) AS n_parts,
       count(DISTINCT part_id) FILTER (is_slow_mover = 'n') AS n_non_slow_parts
FROM cells
GROUP BY ALL
