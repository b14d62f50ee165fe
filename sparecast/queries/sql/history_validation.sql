-- Rows, repeats and odd quantities per warehouse and status.
SELECT warehouse_id,
       CASE WHEN forecast_flag IS DISTINCT FROM 'Y' THEN 'not_flagged'
            WHEN date_key NOT BETWEEN 10000101 AND 99991231 OR try_strptime(date_key::VARCHAR, '%Y%m%d') IS NULL
            THEN 'bad_date'
            WHEN part_id IS NULL OR warehouse_id IS NULL OR stream_id IS NULL THEN 'missing_key'
            WHEN date_key <= 20220101 THEN 'too_early'
            ELSE 'usable' END AS status,
       count(*) AS n_rows, count(*) - count(DISTINCT line) AS n_repeats,
       count(*) FILTER (qty IS NULL OR NOT isfinite(qty)) AS n_missing_qty,
       count(*) FILTER (isfinite(qty) AND qty < 0) AS n_negative_qty,
       coalesce(sum(qty) FILTER (isfinite(qty)), 0) AS qty
FROM demand_history line
GROUP BY ALL
