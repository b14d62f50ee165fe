-- Monthly totals per site and item.
SELECT site_id, item, year(ds)::INT AS year, month(ds)::INT AS month, sum(qty) AS qty, count(*)::INT AS n_days
FROM $site_days UNPIVOT (qty FOR item IN (item_1, item_2, item_3))
GROUP BY ALL
