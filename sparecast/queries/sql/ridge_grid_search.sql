-- Each series' daily holdout error under nine settings.
WITH lines AS (FROM $usable_history), trials AS (
    SELECT DATE '2023-03-01' AS cutoff, *
    FROM (SELECT unnest([7, 14, 24]) AS n_lags), (SELECT unnest([1, 10, 100]) AS penalty)
), errors AS (
    SELECT part_id, warehouse_id, stream_id, n_lags, penalty, round(avg(abs(qty - coalesce(actual, 0))), 6) AS mae
    FROM $ridge_days
    NATURAL LEFT JOIN (SELECT part_id, warehouse_id, stream_id, ds, sum(qty) AS actual FROM lines GROUP BY ALL)
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY part_id, warehouse_id, stream_id ORDER BY mae, n_lags, -penalty) = 1
           AS is_best
FROM (SELECT * REPLACE (if(isfinite(mae), mae, NULL) AS mae) FROM errors)
