-- Each series' gap-free months and cap before each cutoff, from relations named lines and trials.
WITH calendar AS (
    SELECT *, unnest(range(DATE '2022-01-01', cutoff, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT part_id, warehouse_id, stream_id FROM lines), (SELECT cutoff FROM trials)
), months AS (
    SELECT part_id, warehouse_id, stream_id, cutoff, month_start, coalesce(sum(qty), 0) AS qty
    FROM calendar LEFT JOIN (SELECT *, date_trunc('month', ds)::DATE AS month_start FROM lines)
    USING (part_id, warehouse_id, stream_id, month_start)
    GROUP BY ALL
)
SELECT *, 3 * stddev_samp(qty) OVER (PARTITION BY part_id, warehouse_id, stream_id, cutoff) AS cap
FROM months
