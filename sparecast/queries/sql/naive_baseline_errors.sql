-- The errors of three simple predictors per quantity class.
WITH predictions AS (
    SELECT qty_class, unnest(['last', 'mean', 'median']) AS method, unnest([lag_1, prev_mean, prev_q50]) - qty AS miss
    FROM $feature_rows
    WHERE qty IS NOT NULL AND lag_1 IS NOT NULL
)
SELECT method, qty_class, count(*) AS n, avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM predictions
GROUP BY ALL
