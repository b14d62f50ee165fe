-- A ridge autoregression for each series of a relation named lines and each row of one named
-- trials (cutoff, n_lags, penalty). The normal equations are solved by Gauss-Jordan elimination.
WITH RECURSIVE fits AS MATERIALIZED (
    SELECT row_number() OVER () AS fit, *, cutoff - DATE '2022-01-01' - n_lags AS n_samples
    FROM (SELECT DISTINCT part_id, warehouse_id, stream_id FROM lines), trials
), days AS MATERIALIZED (
    SELECT fit, cutoff, n_lags, ds, sum(qty) AS qty
    FROM lines JOIN fits USING (part_id, warehouse_id, stream_id)
    WHERE ds < cutoff
    GROUP BY ALL
), cells AS MATERIALIZED (
    SELECT fit, ds + back::INT AS sample, back, qty
    FROM (SELECT *, unnest(range(n_lags + 1)) AS back FROM days)
    WHERE sample >= DATE '2022-01-01' + n_lags AND sample < cutoff
), variables AS MATERIALIZED (
    SELECT fit, back, n_samples, penalty, cutoff - back::INT AS ds, coalesce(sum(qty), 0) / n_samples AS mean
    FROM (SELECT *, unnest(range(n_lags + 1)) AS back FROM fits) LEFT JOIN cells USING (fit, back)
    GROUP BY fit, back, n_samples, penalty, cutoff
), products AS (
    SELECT fit, a.back AS i, b.back AS j, sum(a.qty * b.qty) AS total
    FROM cells a JOIN cells b USING (fit, sample)
    GROUP BY ALL
), elimination AS (
    SELECT a.fit, 0 AS done, a.back AS i,
           list(coalesce(total, 0) - a.n_samples * a.mean * b.mean + if(a.back = b.back, a.penalty, 0)
                ORDER BY b.back) AS equation
    FROM variables a JOIN variables b USING (fit)
    LEFT JOIN products p ON p.fit = a.fit AND p.i = a.back AND p.j = b.back
    WHERE a.back > 0
    GROUP BY a.fit, a.back
    UNION ALL
    SELECT fit, done + 1, i, list_transform(pairs, lambda pair: pair[1] - factor * pair[2])
    FROM (
        SELECT e.fit, e.done, e.i, list_zip(e.equation, p.equation) AS pairs,
               if(e.i = p.i, 0, e.equation[p.i + 1] / p.equation[p.i + 1]) AS factor
        FROM elimination e JOIN elimination p ON p.fit = e.fit AND p.i = e.done + 1
    )
), weights AS (
    SELECT fit, i AS back, equation[1] / equation[i + 1] AS weight
    FROM elimination JOIN fits USING (fit)
    WHERE done = n_lags
), models AS (
    SELECT fit, sum(if(back = 0, mean, -weight * mean)) AS intercept,
           list(weight ORDER BY back) FILTER (back > 0) AS weights,
           list(coalesce(qty, 0) ORDER BY back) FILTER (back > 0) AS recent
    FROM variables LEFT JOIN weights USING (fit, back) LEFT JOIN days USING (fit, ds)
    GROUP BY fit
)
SELECT * EXCLUDE (fit, n_samples) FROM fits JOIN models USING (fit)
