-- Every series' gap-free months and its cap.
WITH lines AS (FROM $usable_history), trials AS (FROM $production_trial)
SELECT part_id, warehouse_id, stream_id, year(month_start)::INT AS year, month(month_start)::INT AS month, qty, cap
FROM $history_months
