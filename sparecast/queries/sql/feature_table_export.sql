-- The training table with its lags filled from older ones, without featureless rows.
SELECT * REPLACE (
    coalesce(lag_1, lag_2, lag_3, lag_4, lag_5, lag_6, lag_7, lag_8, lag_9, lag_10, lag_11) AS lag_1,
    coalesce(lag_2, lag_3, lag_4, lag_5, lag_6, lag_7, lag_8, lag_9, lag_10, lag_11) AS lag_2,
    coalesce(lag_3, lag_4, lag_5, lag_6, lag_7, lag_8, lag_9, lag_10, lag_11) AS lag_3,
    coalesce(lag_4, lag_5, lag_6, lag_7, lag_8, lag_9, lag_10, lag_11) AS lag_4,
    coalesce(lag_5, lag_6, lag_7, lag_8, lag_9, lag_10, lag_11) AS lag_5,
    coalesce(lag_6, lag_7, lag_8, lag_9, lag_10, lag_11) AS lag_6,
    coalesce(lag_7, lag_8, lag_9, lag_10, lag_11) AS lag_7,
    coalesce(lag_8, lag_9, lag_10, lag_11) AS lag_8,
    coalesce(lag_9, lag_10, lag_11) AS lag_9,
    coalesce(lag_10, lag_11) AS lag_10
)
FROM $feature_rows
WHERE coalesce(lag_1, lag_2, lag_3, lag_4, lag_5, lag_6, lag_7, lag_8, lag_9, lag_10, lag_11, prev_max)
      IS NOT NULL
