-- The usable later bookings, each once.
WITH order_lines AS (SELECT DISTINCT * FROM demand_arrivals)
FROM $usable_lines
