-- The cutoff and model of the production run.
SELECT DATE '2023-09-01' AS cutoff, 24 AS n_lags, 1 AS penalty
