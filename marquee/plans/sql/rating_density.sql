-- Gaussian kernel density of the rating values at 200 points, Scott bandwidth.
WITH v AS (SELECT rating AS v FROM ratings WHERE rating IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS mn, (max(v) - min(v)) / 199 AS step FROM v),
c AS (SELECT v, count(*) AS k FROM v GROUP BY v),
g AS (SELECT i FROM range(0, 200) t(i))
SELECT CAST(g.i + 1 AS INTEGER) AS point, s.mn + g.i * s.step AS x,
       sum(c.k * exp(-0.5 * pow((s.mn + g.i * s.step - c.v) / s.h, 2))) * 0.3989422804014327 / (s.n * s.h) AS density
FROM g, s, c GROUP BY g.i, s.mn, s.step, s.n, s.h
