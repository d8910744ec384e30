-- One current feedback value per known user and catalogue movie: greatest (ts, event_id) wins.
WITH known AS (SELECT user_id FROM ratings UNION SELECT user_id FROM tags)
SELECT user_id, movie_id, feedback_type, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM interactions WHERE kind = 'feedback' AND user_id IN (SELECT user_id FROM known)
    AND movie_id IN (SELECT movie_id FROM movies)) WHERE rn = 1
