-- The largest finite standing figure of every series and month.
SELECT part_id, warehouse_id, stream_id, plan_year AS year, plan_month AS month,
       max(plan_qty) FILTER (isfinite(plan_qty)) AS plan_qty
FROM standing_forecasts
GROUP BY ALL
