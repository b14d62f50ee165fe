-- Late bookings per warehouse and closed month, beside that month's history.
WITH late AS (
    SELECT warehouse_id, year(ds)::INT AS year, month(ds)::INT AS month, count(*) AS n_entries,
           count(DISTINCT (part_id, stream_id)) AS n_series, sum(qty) AS late_qty,
           max(posted_at::DATE - ds)::INT AS max_delay_days
    FROM $usable_arrivals
    WHERE ds < DATE '2023-09-01'
    GROUP BY ALL
), known AS (
    SELECT warehouse_id, year(ds) AS year, month(ds) AS month, sum(qty) AS qty FROM $usable_history GROUP BY ALL
)
SELECT late.* EXCLUDE (max_delay_days), coalesce(qty, 0) AS history_qty, late_qty / nullif(qty, 0) AS change,
       max_delay_days
FROM late LEFT JOIN known USING (warehouse_id, year, month)
