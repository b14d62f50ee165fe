-- Each run of calendar months that a part's trimmed rows skip.
WITH months AS (SELECT DISTINCT part_id, date_trunc('month', period_start)::DATE AS month FROM $trimmed_rows)
SELECT part_id, (month + INTERVAL 1 MONTH)::DATE AS first_missing,
       (date_diff('month', month, lead(month) OVER (PARTITION BY part_id ORDER BY month)) - 1)::INT AS n_missing
FROM months
QUALIFY n_missing > 0
