-- The supplier's score with missing values imputed.
WITH scored AS (
    SELECT month_no, actual, imputed_error AS error FROM $launch_pairs WHERE matched
    UNION ALL SELECT unnest([2, 3, 4, 5, 6]), NULL, NULL
)
FROM $error_scores
