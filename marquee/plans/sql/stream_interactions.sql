-- The whole feed applied to rating, feedback and quality edges of known users and movies.
WITH known AS (SELECT user_id FROM ratings UNION SELECT user_id FROM tags),
ev AS (SELECT kind, user_id, movie_id,
              CASE WHEN kind = 'rating' THEN rating END AS value_double,
              CASE WHEN kind = 'feedback' THEN feedback_type END AS value_text,
              CASE WHEN kind = 'quality' THEN quality END AS value_int, ts, event_id
       FROM interactions
       WHERE kind IN ('rating', 'feedback', 'quality') AND user_id IN (SELECT user_id FROM known)
         AND movie_id IN (SELECT movie_id FROM movies))
SELECT kind, user_id, movie_id, value_double, value_text, value_int, ts, event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, user_id, movie_id ORDER BY ts DESC, event_id DESC) AS rn FROM ev)
WHERE rn = 1
