-- The finite actuals and forecasts, one per row.
WITH cells AS (
    SELECT 'actual' AS source, part_id, warehouse_id, lifecycle,
           if(launch_month BETWEEN 100001 AND 999912 AND launch_month % 100 BETWEEN 1 AND 12,
              printf('%04d-%02d', launch_month // 100, launch_month % 100), NULL) AS launch_label,
           unnest([1, 2, 3, 4, 5, 6]) AS month_no, unnest([m1, m2, m3, m4, m5, m6]) AS qty
    FROM launch_actuals
    UNION ALL
    SELECT 'forecast', part_id, warehouse_id, NULL, NULL, unnest([2, 3, 4, 5, 6, 7]), unnest([m1, m2, m3, m4, m5, m6])
    FROM launch_forecasts
)
FROM cells WHERE isfinite(qty)
