-- The recent order lines of the two parts with the most new launches.
SELECT * FROM demand_history
WHERE date_key > 20220101 AND part_id IN (
    SELECT part_id FROM launch_actuals WHERE lifecycle = 'new' AND part_id IS NOT NULL
    GROUP BY part_id ORDER BY count(*) DESC, part_id LIMIT 2
)
