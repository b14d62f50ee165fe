-- Every pair of a new part's actual row and a forecast row, by month, with its error under both policies.
WITH months AS (
    SELECT a.part_id, a.warehouse_id, a.launch_month, f.matched, unnest([2, 3, 4, 5, 6]) AS month_no,
           unnest([a.m2, a.m3, a.m4, a.m5, a.m6]) AS actual, unnest([f.m1, f.m2, f.m3, f.m4, f.m5]) AS forecast
    FROM launch_actuals a LEFT JOIN (SELECT *, true AS matched FROM launch_forecasts) f
    ON a.part_id IS NOT DISTINCT FROM f.part_id AND a.warehouse_id IS NOT DISTINCT FROM f.warehouse_id
    WHERE lifecycle = 'new'
), known AS (
    SELECT * REPLACE (if(isfinite(actual), actual, NULL) AS actual, if(isfinite(forecast), forecast, NULL) AS forecast)
    FROM months
)
SELECT *,
       if(matched, abs(if(forecast >= 0.01, forecast, 1) - coalesce(actual, 1)), NULL)
           / nullif(coalesce(actual, 1), 0) AS imputed_error,
       abs(coalesce(forecast, 1) - actual) / nullif(actual, 0) AS observed_error
FROM known
