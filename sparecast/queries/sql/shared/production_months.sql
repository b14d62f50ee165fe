-- The months of the production run.
WITH lines AS (FROM $usable_history), trials AS (FROM $production_trial)
FROM $run_months
