-- Scores of 1.5 z turned back into stars and clipped to 0.5..5.
WITH e AS (SELECT user_id, movie_id, rating FROM (SELECT user_id, movie_id, rating, ts FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1) WHERE rating IS NOT NULL),
s AS (SELECT avg(rating) AS mean, stddev_samp(rating) AS std FROM e),
z AS (SELECT e.user_id, e.movie_id, CASE WHEN s.std <> 0 THEN (e.rating - s.mean) / s.std END AS z, s.mean, s.std FROM e, s)
SELECT user_id, movie_id, CASE WHEN z IS NULL THEN NULL ELSE least(greatest(1.5 * z * std + mean, 0.5), 5.0) END AS predicted FROM z
