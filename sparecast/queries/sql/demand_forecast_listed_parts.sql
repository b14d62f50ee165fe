-- The forecast of the new parts, appended to the standing forecast.
FROM $demand_forecast_refresh
WHERE part_id IN (SELECT part_id FROM launch_actuals WHERE lifecycle = 'new')
UNION ALL
FROM standing_forecasts
