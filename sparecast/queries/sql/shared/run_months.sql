-- History and capped forecast months for relations named lines and trials. Forecasts have a horizon above 0.
WITH history AS MATERIALIZED (FROM $history_months), predicted AS (
    SELECT part_id, warehouse_id, stream_id, cutoff, date_trunc('month', ds)::DATE AS month_start,
           sum(qty) AS uncapped, count(*) FILTER (floored) AS n_floored
    FROM $ridge_days
    GROUP BY ALL
), months AS (
    FROM history
    UNION ALL BY NAME
    SELECT *, least(uncapped, cap) AS qty
    FROM predicted NATURAL JOIN (SELECT DISTINCT * EXCLUDE (month_start, qty) FROM history)
)
SELECT * REPLACE (round_even(qty * 100, 0) / 100 AS qty), months.qty AS unrounded,
       year(month_start)::INT AS year, month(month_start)::INT AS month,
       (date_diff('month', cutoff, month_start) + 1)::INT AS horizon
FROM months
