-- Gaussian kernel density of pH per quality class on 512 grid points.
WITH x AS (SELECT quality, ph, sample_id FROM wine_samples WHERE ph IS NOT NULL),
p AS (SELECT quality, count(*) AS n, avg(ph) AS mean_ph, stddev_samp(ph) AS sd, min(ph) AS lo, max(ph) AS hi,
             quantile_cont(ph, 0.75) - quantile_cont(ph, 0.25) AS iqr, arg_min(ph, sample_id) AS x1
      FROM x GROUP BY quality HAVING count(*) >= 2),
b AS (SELECT *, 0.9 * CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34) WHEN sd > 0 THEN sd WHEN iqr / 1.34 > 0 THEN iqr / 1.34
                           WHEN abs(x1) > 0 THEN abs(x1) ELSE 1.0 END * pow(n, -0.2) AS bw FROM p),
g AS (SELECT b.quality, CAST(i.i AS INTEGER) AS point_no, b.lo - 3 * b.bw + (i.i - 1) * (b.hi - b.lo + 6 * b.bw) / 511 AS g, b.mean_ph, b.bw, b.n
      FROM b, range(1, 513) i(i))
SELECT g.quality, g.point_no, g.g AS ph, sum(exp(-0.5 * ((g.g - x.ph) / g.bw) ^ 2) / sqrt(2 * pi())) / (g.n * g.bw) AS density, g.mean_ph, g.bw
FROM g JOIN x ON x.quality = g.quality
GROUP BY g.quality, g.point_no, g.g, g.mean_ph, g.bw, g.n
