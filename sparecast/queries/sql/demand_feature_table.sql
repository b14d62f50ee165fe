-- The monthly training table.
SELECT * EXCLUDE (prev_peak) FROM $feature_rows
