-- The errors of the holdout predictions under four rules for limiting a forecast month.
WITH run AS MATERIALIZED (FROM $holdout_months), limits AS (
    SELECT part_id, warehouse_id, stream_id, avg(qty) AS mean, max(qty) AS highest,
           quantile_cont(qty, [0.15, 0.85]) FILTER (horizon > -6) AS band
    FROM run
    WHERE horizon <= 0
    GROUP BY ALL
), compared AS (
    SELECT horizon, coalesce(actual, 0) AS actual, least(uncapped, cap) AS sigma,
           least(uncapped, greatest(mean + cap, 0)) AS mean_plus_sigma, least(uncapped, greatest(highest, 0)) AS peak,
           least(greatest(uncapped, band[1]), band[2]) AS recent_band
    FROM run NATURAL JOIN limits NATURAL LEFT JOIN $actual_months
    WHERE horizon > 0
)
SELECT rule, count(*) FILTER (horizon = 1) AS n_series, sum(forecast) AS forecast_qty, sum(actual) AS actual_qty,
       sum(abs(forecast - actual)) / nullif(sum(abs(actual)), 0) AS wmape,
       sum(forecast - actual) / nullif(sum(abs(actual)), 0) AS bias
FROM compared UNPIVOT (forecast FOR rule IN (sigma, mean_plus_sigma, peak, recent_band))
GROUP BY rule
