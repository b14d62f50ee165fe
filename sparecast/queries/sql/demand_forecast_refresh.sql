-- Monthly history and six capped forecast months per series.
SELECT part_id, warehouse_id, stream_id, year, month, qty FROM $production_months
