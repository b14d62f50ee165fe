-- The usable lines of the history and of the later bookings.
FROM $usable_history UNION ALL BY NAME FROM $usable_arrivals
