-- Errors by cutoff and month ahead, over the series known at each cutoff.
WITH lines AS (FROM $usable_history), trials AS (
    SELECT unnest(range(DATE '2022-10-01', DATE '2023-04-01', INTERVAL 1 MONTH))::DATE AS cutoff,
           24 AS n_lags, 1 AS penalty
), pairs AS (
    SELECT cutoff, horizon, qty AS forecast, coalesce(actual, 0) AS actual
    FROM $run_months
    NATURAL JOIN (SELECT part_id, warehouse_id, stream_id, min(ds) AS first_day FROM lines GROUP BY ALL)
    LEFT JOIN $actual_months USING (part_id, warehouse_id, stream_id, month_start)
    WHERE horizon > 0 AND first_day < cutoff
)
SELECT cutoff, horizon, count(*) AS n_series, sum(forecast) AS forecast_qty, sum(actual) AS actual_qty,
       avg(abs(forecast - actual)) AS mae, sum(abs(forecast - actual)) / nullif(sum(abs(actual)), 0) AS wmape
FROM pairs
GROUP BY ALL
