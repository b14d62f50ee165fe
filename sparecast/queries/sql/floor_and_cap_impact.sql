-- What the floor and the cap did to each series.
SELECT part_id, warehouse_id, stream_id, sum(n_floored)::INT AS n_floored_days, cap,
       (count(*) FILTER (uncapped > cap))::INT AS n_capped_months,
       if(isfinite(sum(uncapped)), sum(uncapped), NULL) AS uncapped_qty, sum(unrounded) AS capped_qty,
       cap = 0 AND n_capped_months > 0 AS wiped_out
FROM $production_months
WHERE horizon > 0
GROUP BY part_id, warehouse_id, stream_id, cap
