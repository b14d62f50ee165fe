-- Every series on the shared daily calendar.
WITH lines AS (FROM $usable_history), calendar AS (
    SELECT *, unnest(generate_series(DATE '2022-01-01', DATE '2023-09-01', INTERVAL 1 DAY))::DATE AS ds
    FROM (SELECT DISTINCT part_id, warehouse_id, stream_id FROM lines)
)
SELECT part_id, warehouse_id, stream_id, ds, coalesce(sum(qty), 0) AS qty,
       if(ds < DATE '2023-03-01', 'train', 'test') AS split
FROM calendar LEFT JOIN lines USING (part_id, warehouse_id, stream_id, ds)
GROUP BY ALL
