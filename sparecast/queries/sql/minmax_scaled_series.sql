-- Every measure of every complete row, scaled by its series' range and converted back.
WITH cells AS (
    SELECT series_id, t, unnest([0, 1, 2, 3, 4]) AS feature_no,
           unnest([feature_0, feature_1, feature_2, feature_3, feature_4]) AS value
    FROM multivariate_series
    WHERE isfinite(COLUMNS('feature_[0-4]'))
), ranges AS (
    SELECT series_id, feature_no, min(value) AS low, max(value) AS high, if(high = low, 1, high - low) AS span
    FROM cells
    GROUP BY series_id, feature_no
)
SELECT series_id, t, feature_no, low, high, (value - low) / span AS scaled, scaled * span + low AS restored
FROM cells JOIN ranges USING (series_id, feature_no)
