-- The usable rows of a relation named order_lines, with their day and a known quantity.
SELECT * REPLACE (if(isfinite(qty), qty, 0) AS qty), try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS ds
FROM order_lines
WHERE forecast_flag = 'Y'
  AND part_id IS NOT NULL AND warehouse_id IS NOT NULL AND stream_id IS NOT NULL
  AND date_key BETWEEN 20220102 AND 99991231 AND ds IS NOT NULL
