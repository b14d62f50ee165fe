-- Each series' label, split back into keys.
WITH labelled AS (
    SELECT DISTINCT part_id, warehouse_id, stream_id, part_id || '_' || warehouse_id || '_' || stream_id AS label
    FROM $usable_history
)
SELECT *, len(string_split(label, '_'))::INT AS n_pieces, split_part(label, '_', 1) AS parsed_part,
       split_part(label, '_', 2) AS parsed_warehouse, split_part(label, '_', 3) AS parsed_stream,
       [parsed_part, parsed_warehouse, parsed_stream] = [part_id, warehouse_id, stream_id] AS round_trips,
       count(*) OVER (PARTITION BY label) AS n_same_label
FROM labelled
