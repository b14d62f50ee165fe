-- The rounded demand of every series and month that has order lines.
SELECT part_id, warehouse_id, stream_id, date_trunc('month', ds)::DATE AS month_start,
       round_even(sum(qty) * 100, 0) / 100 AS actual
FROM $usable_history
GROUP BY ALL
