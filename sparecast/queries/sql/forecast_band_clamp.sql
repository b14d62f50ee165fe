-- Forecast months held within percentiles of the last six history months.
SELECT part_id, warehouse_id, stream_id, year, month, qty,
       quantile_cont(qty, 0.15) FILTER (horizon BETWEEN -5 AND 0) OVER series AS band_low,
       quantile_cont(qty, 0.85) FILTER (horizon BETWEEN -5 AND 0) OVER series AS band_high,
       least(greatest(qty, band_low), band_high) AS clamped_qty
FROM $production_months
WINDOW series AS (PARTITION BY part_id, warehouse_id, stream_id)
QUALIFY horizon > 0
