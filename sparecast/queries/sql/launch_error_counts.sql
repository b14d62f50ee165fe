-- The distinct pairs' errors and buckets, and how many pairs are alike.
SELECT part_id, warehouse_id, month_no, actual, forecast, count(*) AS n_pairs,
       imputed_error, observed_error, imputed_bucket, observed_bucket
FROM $launch_errors_by_part
GROUP BY ALL
