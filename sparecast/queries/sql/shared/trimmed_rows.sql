-- Each part's numbered monthly rows from its first demand on.
WITH placed AS (
    SELECT *, min(period_start) FILTER (qty IS DISTINCT FROM 0) OVER (PARTITION BY part_id) AS first_period
    FROM $monthly_rows
    WHERE part_id IS NOT NULL AND period_start IS NOT NULL
), counted AS (
    SELECT *, (count(*) FILTER (period_start < first_period) OVER (PARTITION BY part_id))::INT AS n_trimmed
    FROM placed
)
SELECT *, (row_number() OVER (
    PARTITION BY part_id
    ORDER BY period_start, qty, freq_class, price_class, qty_class, is_slow_mover, has_substitute, assembly
))::INT AS position
FROM counted
WHERE period_start >= first_period
