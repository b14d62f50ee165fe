-- The weighted error per launch month and month since launch.
SELECT if(launch_month BETWEEN 100001 AND 999912 AND launch_month % 100 BETWEEN 1 AND 12,
          printf('%04d-%02d', launch_month // 100, launch_month % 100), 'unknown') AS cohort,
       month_no, count(*) AS n_pairs, sum(actual) AS actual_qty, sum(coalesce(forecast, 1)) AS forecast_qty,
       sum(abs(coalesce(forecast, 1) - actual)) / nullif(sum(abs(actual)), 0) AS wmape
FROM $launch_pairs
WHERE actual IS NOT NULL
GROUP BY ALL
