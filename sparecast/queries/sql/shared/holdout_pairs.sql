-- Each forecast month of the holdout run beside its actual demand.
SELECT part_id, warehouse_id, stream_id, year, month, horizon, qty AS forecast, coalesce(actual, 0) AS actual
FROM $holdout_months LEFT JOIN $actual_months USING (part_id, warehouse_id, stream_id, month_start)
WHERE horizon > 0
