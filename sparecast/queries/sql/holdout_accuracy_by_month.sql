-- The holdout forecast's errors by month ahead.
WITH scored AS MATERIALIZED (
    SELECT *, horizon AS month_no, abs(forecast - actual) / nullif(actual, 0) AS error FROM $holdout_pairs
), totals AS (
    SELECT month_no, count(*) AS n_series, sum(abs(forecast - actual)) / nullif(sum(abs(actual)), 0) AS wmape,
           avg((forecast - actual) ** 2) AS mse
    FROM scored
    GROUP BY month_no
)
SELECT month_no AS horizon, n_series, n_zero_actual, mape, wmape, mse, COLUMNS('share_.*')
FROM totals JOIN $error_scores USING (month_no)
