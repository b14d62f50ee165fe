-- Each warehouse's ten series with the largest holdout error.
WITH totals AS (
    SELECT warehouse_id, part_id, stream_id, round(sum(forecast), 2) AS forecast_qty,
           round(sum(actual), 2) AS actual_qty, round(sum(abs(forecast - actual)), 2) AS abs_error
    FROM $holdout_pairs
    GROUP BY ALL
)
SELECT warehouse_id,
       (row_number() OVER (PARTITION BY warehouse_id ORDER BY abs_error DESC, part_id, stream_id))::INT AS place,
       * EXCLUDE (warehouse_id)
FROM totals
QUALIFY place <= 10
