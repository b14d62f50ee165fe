-- The forecast per part and warehouse, with a column per month.
SELECT part_id, warehouse_id,
       round(sum(qty) FILTER (horizon = 1), 2) AS m1, round(sum(qty) FILTER (horizon = 2), 2) AS m2,
       round(sum(qty) FILTER (horizon = 3), 2) AS m3, round(sum(qty) FILTER (horizon = 4), 2) AS m4,
       round(sum(qty) FILTER (horizon = 5), 2) AS m5, round(sum(qty) FILTER (horizon = 6), 2) AS m6
FROM $production_months
GROUP BY ALL
