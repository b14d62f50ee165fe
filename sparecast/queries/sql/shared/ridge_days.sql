-- 180 recursive daily predictions from each of the ridge fits.
WITH RECURSIVE steps AS (
    SELECT *, 0 AS step FROM $ridge_fits
    UNION ALL
    SELECT * REPLACE ([intercept + list_dot_product(weights, recent)] || recent[:-2] AS recent, step + 1 AS step)
    FROM steps
    WHERE step < 180
)
SELECT part_id, warehouse_id, stream_id, cutoff, n_lags, penalty, step, cutoff + (step - 1) AS ds,
       recent[1] < 0.1 AS floored, if(floored, 0, recent[1]) AS qty
FROM steps
WHERE step > 0
