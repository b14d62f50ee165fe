-- The errors of the holdout forecast and of the standing forecast over the months that both have.
WITH totals AS (
    SELECT part_id, warehouse_id, stream_id, count(*)::INT AS n_months,
           round_even(sum(actual) * 100, 0) / 100 AS actual_qty,
           round_even(sum(abs(forecast - actual)) * 100, 0) / 100 AS model_error,
           round_even(sum(abs(plan_qty - actual)) * 100, 0) / 100 AS standing_error
    FROM $holdout_pairs JOIN $standing_figures USING (part_id, warehouse_id, stream_id, year, month)
    WHERE plan_qty IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE sign(model_error - standing_error) WHEN -1 THEN 'model' WHEN 1 THEN 'standing' ELSE 'tie' END AS winner
FROM totals
