-- Each site's values on the days that it has.
SELECT site_id, ds, sum(if(isfinite(COLUMNS('item_.')), COLUMNS('item_.'), NULL))
FROM (SELECT DISTINCT * FROM item_sales WHERE ds IS NOT NULL)
GROUP BY site_id, ds
