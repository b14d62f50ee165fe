-- The same table from a cutoff half a year earlier.
SELECT part_id, warehouse_id, stream_id, year, month, qty FROM $holdout_months
