-- Forecast totals at four levels, beside the demand a year earlier.
WITH months AS (
    SELECT *, lag(qty, 12) OVER (PARTITION BY part_id, warehouse_id, stream_id ORDER BY horizon) AS prior_qty
    FROM $production_months
    QUALIFY horizon > 0
), members AS (
    SELECT *, unnest(['part', 'warehouse', 'stream', 'network']) AS level,
           unnest([part_id, warehouse_id, stream_id, 'all']) AS member
    FROM months
)
SELECT level, member, year, month, count(*) AS n_series,
       round(sum(qty), 2) AS qty, round(sum(prior_qty), 2) AS prior_year_qty
FROM members
GROUP BY ALL
