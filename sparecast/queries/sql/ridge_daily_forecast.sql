-- Each series' 180 floored daily predictions.
WITH lines AS (FROM $usable_history), trials AS (FROM $production_trial)
SELECT part_id, warehouse_id, stream_id, step, ds, if(isfinite(qty), qty, NULL) AS qty FROM $ridge_days
