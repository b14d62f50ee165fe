-- Per launch, the errors of the supplier and of the model as of the end of the launch month.
WITH pairs AS MATERIALIZED (
    SELECT *, (make_date(launch_month // 100, 1, 1) + to_months(launch_month % 100))::DATE AS cutoff
    FROM $launch_pairs
    WHERE actual IS NOT NULL AND launch_month BETWEEN 202202 AND 202308 AND launch_month % 100 BETWEEN 1 AND 12
), lines AS (
    FROM $usable_history SEMI JOIN pairs USING (part_id, warehouse_id)
), trials AS (
    SELECT DISTINCT cutoff, 24 AS n_lags, 1 AS penalty FROM pairs
), figures AS (
    SELECT part_id, warehouse_id, cutoff, horizon + 1 AS month_no, count(*)::INT AS n_series,
           round_even(sum(qty) * 100, 0) / 100 AS figure
    FROM $run_months
    NATURAL JOIN (SELECT part_id, warehouse_id, stream_id, min(ds) AS first_day FROM lines GROUP BY ALL)
    WHERE horizon > 0 AND first_day < cutoff
    GROUP BY ALL
), errors AS (
    SELECT part_id, warehouse_id, launch_month, n_series, count(*) AS n_compared, sum(actual) AS actual_qty,
           sum(abs(figure - actual)) AS model_error, sum(abs(coalesce(forecast, 1) - actual)) AS supplier_error
    FROM pairs JOIN figures USING (part_id, warehouse_id, cutoff, month_no)
    GROUP BY ALL
)
SELECT *, CASE WHEN supplier_error - model_error > 1e-6 THEN 'model'
               WHEN model_error - supplier_error > 1e-6 THEN 'supplier' ELSE 'tie' END AS winner
FROM errors
