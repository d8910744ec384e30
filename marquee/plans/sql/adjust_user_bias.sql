-- Denormalised scores shifted by half the user's deviation from 3.5, clipped again.
WITH e AS (SELECT user_id, movie_id, rating FROM (SELECT user_id, movie_id, rating, ts FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1) WHERE rating IS NOT NULL),
s AS (SELECT avg(rating) AS mean, stddev_samp(rating) AS std FROM e),
p AS (SELECT e.user_id, e.movie_id,
             least(greatest(1.5 * ((e.rating - s.mean) / s.std) * s.std + s.mean, 0.5), 5.0) AS predicted FROM e, s),
u AS (SELECT user_id, avg(rating) AS um FROM e GROUP BY user_id)
SELECT p.user_id, p.movie_id,
       CASE WHEN u.um IS NULL THEN p.predicted ELSE least(greatest(p.predicted + 0.5 * (u.um - 3.5), 0.5), 5.0) END AS adjusted
FROM p LEFT JOIN u USING (user_id)
