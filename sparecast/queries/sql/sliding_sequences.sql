-- Ten-step inputs and their targets within each series' train and test rows.
WITH vectors AS (
    SELECT series_id, t, list(scaled ORDER BY feature_no) AS vector FROM $minmax_scaled_series GROUP BY ALL
), divided AS (
    SELECT *, if(5 * row_number() OVER (series ORDER BY t) <= 4 * count(*) OVER series, 'train', 'test') AS split
    FROM vectors
    WINDOW series AS (PARTITION BY series_id)
)
SELECT series_id, t AS target_t, split,
       list(vector) OVER (PARTITION BY series_id, split ORDER BY t ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS inputs,
       vector AS target
FROM divided
QUALIFY len(inputs) = 10
