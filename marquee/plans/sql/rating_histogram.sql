-- Equal-width bins of every non-null rating value, empty bins kept.
WITH v AS (SELECT rating AS v FROM ratings WHERE rating IS NOT NULL),
s AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
p AS (SELECT lo, (hi - lo) / 10 AS width FROM s),
b AS (SELECT CAST(least(floor((v - lo) / width) + 1, 10) AS INTEGER) AS bin, count(*) AS c FROM v, p GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * width AS lower, lo + g.bin * width AS upper,
       CAST(coalesce(c, 0) AS BIGINT) AS count
FROM p CROSS JOIN range(1, 10 + 1) g(bin) LEFT JOIN b ON b.bin = g.bin
