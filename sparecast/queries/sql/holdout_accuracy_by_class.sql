-- The holdout forecast's weighted error by the series' latest classes, with subtotals.
WITH classes AS (
    SELECT DISTINCT ON (part_id, warehouse_id, stream_id) part_id, warehouse_id, stream_id, qty_class, price_class
    FROM $usable_history
    ORDER BY date_key DESC, qty_class, price_class
)
SELECT CASE grouping(qty_class, price_class) WHEN 0 THEN 'pair' WHEN 1 THEN 'qty_class' ELSE 'all' END AS level,
       qty_class, price_class, count(*) // 6 AS n_series, sum(forecast) AS forecast_qty, sum(actual) AS actual_qty,
       sum(abs(forecast - actual)) / nullif(sum(abs(actual)), 0) AS wmape
FROM $holdout_pairs JOIN classes USING (part_id, warehouse_id, stream_id)
GROUP BY ROLLUP (qty_class, price_class)
HAVING count(*) > 0
