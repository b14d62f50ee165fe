-- The mean error and bucket shares per month_no of a relation named scored (month_no, actual, error).
WITH counts AS (
    SELECT month_no, count(error) AS n_scored, count(*) FILTER (actual = 0) AS n_zero_actual, avg(error) AS mape,
           count(*) FILTER (error >= 0 AND error < 0.1) AS share_0_10,
           count(*) FILTER (error >= 0.1 AND error < 0.3) AS share_10_30,
           count(*) FILTER (error >= 0.3 AND error < 0.5) AS share_30_50,
           count(*) FILTER (error >= 0.5 AND error < 1) AS share_50_100,
           count(*) FILTER (error >= 1 AND error < 100000) AS share_over_100,
           count(*) FILTER (error >= 0 AND error < 100000) AS n_bucketed
    FROM scored
    GROUP BY month_no
)
SELECT month_no, n_scored, n_zero_actual, mape, COLUMNS('share_.*') / nullif(n_bucketed, 0) FROM counts
