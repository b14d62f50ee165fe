-- Each series' weight and latest demand per lag.
WITH lines AS (FROM $usable_history), trials AS (FROM $production_trial), lags AS (
    SELECT *, unnest(range(1, 25))::INT AS lag_no, unnest(weights) AS weight, unnest(recent) AS recent_qty
    FROM $ridge_fits
)
SELECT part_id, warehouse_id, stream_id, lag_no, if(abs(weight) < 1e-9, 0, weight) AS weight, recent_qty,
       if(abs(intercept) < 1e-9, 0, intercept) AS intercept
FROM lags
