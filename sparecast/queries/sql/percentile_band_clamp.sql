-- Each series held, from the anchor on, within percentiles of its six days before.
WITH days AS (
    SELECT series_id, ds, sum(qty) FILTER (isfinite(qty)) AS qty
    FROM (SELECT DISTINCT * FROM clamp_series WHERE ds IS NOT NULL)
    GROUP BY ALL
), bands AS (
    SELECT series_id, quantile_cont(qty, 0.15) AS band_low, quantile_cont(qty, 0.85) AS band_high
    FROM (FROM days WHERE ds < DATE '2023-08-15' QUALIFY rank() OVER (PARTITION BY series_id ORDER BY ds DESC) <= 6)
    GROUP BY series_id
)
SELECT *, CASE WHEN ds < DATE '2023-08-15' THEN qty WHEN qty < band_low THEN band_low
               WHEN qty > band_high THEN band_high ELSE qty END AS clamped_qty
FROM days LEFT JOIN bands USING (series_id)
