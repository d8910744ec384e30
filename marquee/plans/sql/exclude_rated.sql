-- Interaction pairs the user has no rating edge for.
SELECT DISTINCT i.user_id, i.movie_id FROM interactions i
WHERE i.user_id IS NOT NULL AND i.movie_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = i.user_id AND r.movie_id = i.movie_id)
