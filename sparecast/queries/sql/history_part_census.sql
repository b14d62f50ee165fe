-- Every part's rows and its share of the recent ones.
SELECT part_id, count(*) AS n_rows, count(*) FILTER (date_key > 20220101) AS n_recent_rows,
       n_recent_rows / nullif(sum(n_recent_rows) OVER (), 0) AS recent_share
FROM demand_history
GROUP BY part_id
