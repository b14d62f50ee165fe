-- How often and how evenly each series has demand in the months before the production cutoff.
WITH lines AS (FROM $usable_history), trials AS (FROM $production_trial), gap_free_months AS (FROM $history_months)
SELECT * EXCLUDE (croston) FROM $month_patterns
