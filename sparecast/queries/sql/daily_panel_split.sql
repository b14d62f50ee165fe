-- A summary of each site's train and test days.
SELECT site_id, if(ds <= DATE '2014-07-15', 'train', 'test') AS split, min(ds) AS first_ds, max(ds) AS last_ds,
       count(*) AS n_days, count(*) FILTER (is_gap) AS n_gap_days,
       3 * count(*) - count(item_1) - count(item_2) - count(item_3) AS n_missing_cells
FROM $daily_panel_regularized
GROUP BY ALL
