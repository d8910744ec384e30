-- Live rating events of known users and movies upserted onto the rating edges.
WITH edges AS (SELECT user_id, movie_id, rating, CAST(ts AS TIMESTAMP) AS ts FROM (SELECT user_id, movie_id, rating, ts FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1)),
live AS (SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM interactions WHERE kind = 'rating' AND user_id IN (SELECT user_id FROM ratings)
    AND movie_id IN (SELECT movie_id FROM movies)) WHERE rn = 1)
SELECT coalesce(l.user_id, e.user_id) AS user_id, coalesce(l.movie_id, e.movie_id) AS movie_id,
       CASE WHEN l.user_id IS NOT NULL THEN l.rating ELSE e.rating END AS rating,
       CASE WHEN l.user_id IS NOT NULL THEN l.ts ELSE e.ts END AS ts,
       CASE WHEN l.user_id IS NOT NULL THEN 'live' ELSE 'export' END AS source
FROM edges e FULL JOIN live l ON e.user_id = l.user_id AND e.movie_id = l.movie_id
