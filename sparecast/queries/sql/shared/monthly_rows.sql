-- The monthly rows of the demand per part.
SELECT * REPLACE (if(isfinite(qty), qty, NULL) AS qty) FROM part_demand WHERE period_type = 'month'
