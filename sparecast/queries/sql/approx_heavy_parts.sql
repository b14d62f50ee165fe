-- The parts with at least 0.1% of the recent rows.
SELECT part_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM demand_history
WHERE part_id IS NOT NULL AND date_key > 20220101
GROUP BY part_id
QUALIFY estimated_rows * 1000 >= total_rows
