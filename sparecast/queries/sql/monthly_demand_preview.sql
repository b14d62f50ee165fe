-- The first five trimmed rows.
SELECT (row_number() OVER (ORDER BY part_id, position))::INT AS row_no, * EXCLUDE (position, n_trimmed)
FROM $trimmed_monthly_demand
QUALIFY row_no <= 5
