-- The months of the holdout run.
WITH lines AS (FROM $usable_history), trials AS (SELECT DATE '2023-03-01' AS cutoff, 24 AS n_lags, 1 AS penalty)
FROM $run_months
