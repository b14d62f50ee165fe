-- Each site's panel on its own daily calendar.
WITH days AS (SELECT *, true AS present FROM $site_days), calendar AS (
    SELECT site_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM days GROUP BY site_id
)
SELECT site_id, ds, item_1, item_2, item_3, present IS NULL AS is_gap
FROM calendar LEFT JOIN days USING (site_id, ds)
