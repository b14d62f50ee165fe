-- Each part's first six months at a warehouse.
WITH months AS (
    SELECT part_id, warehouse_id, year * 100 + month AS launch_month, sum(qty) AS m1
    FROM $monthly_demand_history
    GROUP BY ALL
)
SELECT *, lead(m1, 1) OVER later AS m2, lead(m1, 2) OVER later AS m3, lead(m1, 3) OVER later AS m4,
       lead(m1, 4) OVER later AS m5, lead(m1, 5) OVER later AS m6
FROM months
WINDOW later AS (PARTITION BY part_id, warehouse_id ORDER BY launch_month)
QUALIFY launch_month = min(launch_month) FILTER (m1 <> 0) OVER later
