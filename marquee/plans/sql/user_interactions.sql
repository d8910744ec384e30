-- Ratings and current feedback of every user with titles, newest first.
WITH known AS (SELECT user_id FROM ratings UNION SELECT user_id FROM tags),
fb AS (SELECT user_id, movie_id, feedback_type, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM interactions WHERE kind = 'feedback' AND user_id IN (SELECT user_id FROM known)
    AND movie_id IN (SELECT movie_id FROM movies)) WHERE rn = 1),
c AS (SELECT movie_id, feedback_type, count(*) AS n FROM fb GROUP BY ALL),
grid AS (SELECT DISTINCT movie_id, unnest(['like', 'dislike', 'save_for_later', 'not_interested']) AS feedback_type FROM fb),
stats AS (SELECT coalesce(c.movie_id, grid.movie_id) AS movie_id, coalesce(c.feedback_type, grid.feedback_type) AS feedback_type,
                 coalesce(n, 0)::BIGINT AS count
          FROM c FULL JOIN grid ON c.movie_id = grid.movie_id AND c.feedback_type = grid.feedback_type),
edges AS (SELECT user_id, movie_id, rating, CAST(ts AS TIMESTAMP) AS ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1),
rows AS (SELECT user_id, movie_id, 'RATED' AS kind, rating, NULL::VARCHAR AS feedback_type, ts FROM edges
         UNION ALL SELECT user_id, movie_id, 'GAVE_FEEDBACK', NULL::DOUBLE, feedback_type, ts FROM fb)
SELECT r.user_id, CAST(row_number() OVER (PARTITION BY r.user_id ORDER BY r.ts DESC, r.kind, r.movie_id) AS INTEGER) AS seq,
       r.movie_id, m.title, r.kind, r.rating, r.feedback_type, r.ts
FROM rows r LEFT JOIN movies m USING (movie_id)
