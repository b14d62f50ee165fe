-- Every pair's error and bucket under both policies.
SELECT part_id, warehouse_id, month_no, actual, forecast, imputed_error, observed_error,
       CASE WHEN imputed_error < 0 THEN NULL WHEN imputed_error < 0.1 THEN '0-10%'
            WHEN imputed_error < 0.3 THEN '10%-30%' WHEN imputed_error < 0.5 THEN '30%-50%'
            WHEN imputed_error < 1 THEN '50%-100%' WHEN imputed_error < 100000 THEN '>100%' END AS imputed_bucket,
       CASE WHEN observed_error < 0 THEN NULL WHEN observed_error < 0.1 THEN '0-10%'
            WHEN observed_error < 0.3 THEN '10%-30%' WHEN observed_error < 0.5 THEN '30%-50%'
            WHEN observed_error < 1 THEN '50%-100%' WHEN observed_error < 100000 THEN '>100%' END AS observed_bucket
FROM $launch_pairs
