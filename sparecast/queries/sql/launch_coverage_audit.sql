-- Each key's rows in the actuals and in the forecasts.
WITH counts AS (
    SELECT part_id, warehouse_id, count(is_actual) AS n_actual_rows, count(*) FILTER (lifecycle = 'new') AS n_new_rows,
           count(*) - count(is_actual) AS n_forecast_rows
    FROM (SELECT *, true AS is_actual FROM launch_actuals UNION ALL BY NAME FROM launch_forecasts)
    GROUP BY ALL
)
SELECT *, n_new_rows * n_forecast_rows AS n_pairs,
       CASE WHEN n_forecast_rows = 0 THEN 'no_forecast' WHEN n_actual_rows = 0 THEN 'no_actual'
            WHEN n_actual_rows + n_forecast_rows > 2 THEN 'repeated' ELSE 'matched' END AS status
FROM counts
