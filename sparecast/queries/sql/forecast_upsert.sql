-- The forecast months merged into the standing forecast.
SELECT part_id, warehouse_id, stream_id, year, month, coalesce(qty, plan_qty) AS qty, plan_qty AS old_qty,
       CASE WHEN stood IS NULL THEN 'inserted' WHEN horizon IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM (SELECT *, true AS stood FROM $standing_figures)
FULL JOIN (FROM $production_months WHERE horizon > 0) USING (part_id, warehouse_id, stream_id, year, month)
