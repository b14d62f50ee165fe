-- The training table, with each part's earlier peak.
SELECT part_id, position, period_start, qty, freq_class, price_class, qty_class, has_substitute, assembly,
       lag(qty, 1) OVER part AS lag_1, lag(qty, 2) OVER part AS lag_2, lag(qty, 3) OVER part AS lag_3,
       lag(qty, 4) OVER part AS lag_4, lag(qty, 5) OVER part AS lag_5, lag(qty, 6) OVER part AS lag_6,
       lag(qty, 7) OVER part AS lag_7, lag(qty, 8) OVER part AS lag_8, lag(qty, 9) OVER part AS lag_9,
       lag(qty, 10) OVER part AS lag_10, lag(qty, 11) OVER part AS lag_11,
       max(qty) OVER six AS prev_max, min(qty) OVER six AS prev_min, avg(qty) OVER six AS prev_mean,
       quantile_cont(qty, 0.25) OVER six AS prev_q25,
       quantile_cont(qty, 0.5) OVER six AS prev_q50,
       quantile_cont(qty, 0.85) OVER six AS prev_q85,
       day(period_start)::INT AS day_of_month, dayofyear(period_start)::INT AS day_of_year,
       (isodow(period_start) - 1)::INT AS day_of_week, month(period_start)::INT AS month,
       week(period_start)::INT AS week, quarter(period_start)::INT AS quarter,
       max(qty) OVER (part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_peak
FROM $trimmed_rows
WINDOW part AS (PARTITION BY part_id ORDER BY position),
       six AS (PARTITION BY part_id ORDER BY position ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
QUALIFY period_start >= DATE '2017-07-01'
