-- The forecast from October, with the arrivals, beside the one from September.
WITH later AS (
    WITH lines AS (FROM $history_with_arrivals),
         trials AS (SELECT DATE '2023-10-01' AS cutoff, 24 AS n_lags, 1 AS penalty)
    FROM $run_months
)
SELECT part_id, warehouse_id, stream_id, year, month, earlier.qty AS old_qty, later.qty AS new_qty,
       round_even((later.qty - earlier.qty) * 100, 0) / 100 AS revision
FROM later LEFT JOIN $production_months earlier USING (part_id, warehouse_id, stream_id, year, month)
WHERE later.horizon BETWEEN 1 AND 5
