-- The forecast over history and arrivals together, marking the series that the arrivals touch.
WITH lines AS (FROM $history_with_arrivals), trials AS (FROM $production_trial), series AS (
    SELECT part_id, warehouse_id, stream_id,
           bool_or(entry_id IS NOT NULL AND ds < DATE '2023-09-01') OR count(entry_id) = count(*) AS refreshed
    FROM lines
    GROUP BY ALL
)
SELECT part_id, warehouse_id, stream_id, year, month, qty, refreshed
FROM $run_months JOIN series USING (part_id, warehouse_id, stream_id)
