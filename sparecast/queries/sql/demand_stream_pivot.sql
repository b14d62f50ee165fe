-- Daily demand per part and warehouse, with a column per stream.
SELECT part_id, warehouse_id, ds,
       sum(if(stream_id = 'regular', qty, 0)) AS regular, sum(if(stream_id = 'urgent', qty, 0)) AS urgent,
       sum(if(stream_id = 'warranty', qty, 0)) AS warranty, sum(if(stream_id = 'campaign', qty, 0)) AS campaign,
       sum(if(stream_id = 'direct_ship', qty, 0)) AS direct_ship, sum(if(stream_id = 'contract', qty, 0)) AS contract,
       sum(if(stream_id IN ('regular', 'urgent', 'warranty', 'campaign', 'direct_ship', 'contract'), 0, qty))
           AS other_streams
FROM $usable_history
GROUP BY ALL
