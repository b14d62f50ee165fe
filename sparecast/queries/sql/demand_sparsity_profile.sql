-- Demand days and runs of zeros per series, counted on the zero-filled calendar.
WITH days AS (
    SELECT *, coalesce(max(ds) FILTER (qty <> 0) OVER so_far, DATE '2021-12-31') AS last_demand
    FROM $daily_demand_zero_filled
    WHERE ds < DATE '2023-09-01'
    WINDOW so_far AS (PARTITION BY part_id, warehouse_id, stream_id ORDER BY ds)
)
SELECT part_id, warehouse_id, stream_id, (count(*) FILTER (qty <> 0))::INT AS n_demand_days,
       min(ds) FILTER (qty <> 0) AS first_ds, max(ds) FILTER (qty <> 0) AS last_ds,
       avg(qty) FILTER (qty <> 0) AS mean_size, (last_ds - first_ds) / nullif(n_demand_days - 1, 0) AS mean_interval,
       max(ds - last_demand)::INT AS longest_zero_run
FROM days
GROUP BY part_id, warehouse_id, stream_id
