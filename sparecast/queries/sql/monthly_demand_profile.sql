-- Demand described by class and flag, and the lengths of the parts' histories.
WITH trimmed AS (FROM $trimmed_rows), described(section, label, value) AS (
    SELECT 'qty_class', qty_class, qty FROM $monthly_rows
    UNION ALL SELECT 'has_substitute', has_substitute, qty FROM trimmed
    UNION ALL SELECT 'history_length', 'all', count(qty) FROM trimmed GROUP BY part_id
    UNION ALL SELECT 'history_length', 'all', NULL
)
SELECT section, label, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max_value
FROM described
WHERE label IS NOT NULL
GROUP BY ALL
