-- Key values held by more than one row.
SELECT 'ratings' AS table_name, user_id || ':' || movie_id AS key_text, count(*)::BIGINT AS rows FROM ratings GROUP BY user_id, movie_id HAVING count(*) > 1
UNION ALL SELECT 'genome_scores', movie_id || ':' || tag_id, count(*) FROM genome_scores GROUP BY movie_id, tag_id HAVING count(*) > 1
UNION ALL SELECT 'movies', CAST(movie_id AS VARCHAR), count(*) FROM movies GROUP BY movie_id HAVING count(*) > 1
UNION ALL SELECT 'interactions', CAST(event_id AS VARCHAR), count(*) FROM interactions GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'rating_payloads', CAST(payload_id AS VARCHAR), count(*) FROM rating_payloads GROUP BY payload_id HAVING count(*) > 1
