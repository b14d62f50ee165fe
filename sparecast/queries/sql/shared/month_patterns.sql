-- Each series' demand pattern and Croston rate, from a relation named gap_free_months.
WITH demands AS (
    SELECT *, number - lag(number, 1, 0) OVER (series ORDER BY number) AS gap,
           if(number = min(number) OVER series, 1, 0.1)
               * pow(0.9, row_number() OVER (series ORDER BY number DESC) - 1) AS weight
    FROM (SELECT *, date_diff('month', DATE '2022-01-01', month_start) + 1 AS number FROM gap_free_months)
    WHERE qty > 0
    WINDOW series AS (PARTITION BY part_id, warehouse_id, stream_id)
)
SELECT part_id, warehouse_id, stream_id, count(qty)::INT AS n_demand_months, avg(gap) AS mean_interval,
       round_even(var_samp(qty) / avg(qty) ** 2 * 1e9, 0) / 1e9 AS size_variation,
       CASE WHEN n_demand_months < 2 THEN 'rare'
            WHEN mean_interval >= 1.32 THEN if(size_variation >= 0.49, 'lumpy', 'intermittent')
            ELSE if(size_variation >= 0.49, 'erratic', 'smooth') END AS pattern,
       coalesce(0.95 * sum(weight * qty) / sum(weight * gap), 0) AS croston
FROM (SELECT DISTINCT part_id, warehouse_id, stream_id FROM gap_free_months)
LEFT JOIN demands USING (part_id, warehouse_id, stream_id)
GROUP BY part_id, warehouse_id, stream_id
