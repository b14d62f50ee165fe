-- Per demand pattern, the errors of the holdout forecast and of four forecasts that need no model.
WITH run AS MATERIALIZED (FROM $holdout_months), gap_free_months AS (FROM run WHERE horizon <= 0), methods AS (
    SELECT part_id, warehouse_id, stream_id, month_start, horizon, qty AS model,
           max(qty) FILTER (horizon = 0) OVER series AS last_month,
           avg(qty) FILTER (horizon BETWEEN -5 AND 0) OVER series AS recent_mean,
           lag(qty, 12) OVER (series ORDER BY horizon) AS year_earlier
    FROM run
    WINDOW series AS (PARTITION BY part_id, warehouse_id, stream_id)
    QUALIFY horizon > 0
), compared AS (
    SELECT * REPLACE (coalesce(actual, 0) AS actual)
    FROM methods NATURAL JOIN $month_patterns NATURAL LEFT JOIN $actual_months
)
SELECT pattern, method, count(*) FILTER (horizon = 1) AS n_series, sum(forecast) AS forecast_qty,
       sum(actual) AS actual_qty, sum(abs(forecast - actual)) / nullif(sum(abs(actual)), 0) AS wmape,
       sum(forecast - actual) / nullif(sum(abs(actual)), 0) AS bias
FROM compared UNPIVOT (forecast FOR method IN (model, last_month, recent_mean, croston, year_earlier))
GROUP BY pattern, method
