-- The supplier's score on observed actuals.
WITH scored AS (
    SELECT month_no, actual, observed_error AS error FROM $launch_pairs
    UNION ALL SELECT unnest([2, 3, 4, 5, 6]), NULL, NULL
)
FROM $error_scores
