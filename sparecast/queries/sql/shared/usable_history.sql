-- The usable order lines of the history.
WITH order_lines AS (FROM demand_history)
FROM $usable_lines
