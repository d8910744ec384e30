-- Error of a per-movie mean predictor on a fixed train/validation cut of the rated edges.
WITH e AS (SELECT user_id, movie_id, rating,
                  CASE WHEN (user_id + movie_id) % 5 = 0 THEN 'validation' ELSE 'train' END AS split
           FROM (SELECT user_id, movie_id, rating, ts FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1) WHERE rating IS NOT NULL),
m AS (SELECT movie_id, avg(rating) AS mm FROM e WHERE split = 'train' GROUP BY movie_id),
a AS (SELECT avg(rating) AS am FROM e WHERE split = 'train'),
p AS (SELECT e.split, e.rating, coalesce(m.mm, a.am) AS prediction FROM e LEFT JOIN m USING (movie_id), a)
SELECT split, count(*)::BIGINT AS rows, avg((prediction - rating) * (prediction - rating)) AS mse,
       avg(abs(prediction - rating)) AS mae
FROM p GROUP BY split
