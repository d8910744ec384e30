-- Rows read, kept and set aside, and repeated first-column keys, per raw table.
SELECT table_name, rows_read::BIGINT AS rows_read, (rows_read - rows_aside)::BIGINT AS rows_kept, rows_aside::BIGINT AS rows_aside, repeated_keys::BIGINT AS repeated_keys FROM (
SELECT 'movies' AS table_name, (SELECT count(*) FROM movies) AS rows_read, (SELECT count(*) FROM movies WHERE movie_id IN (SELECT movie_id FROM movies GROUP BY movie_id HAVING count(*) > 1)) AS rows_aside, (SELECT count(*) FROM (SELECT movie_id FROM movies GROUP BY movie_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'ratings' AS table_name, (SELECT count(*) FROM ratings) AS rows_read, 0 AS rows_aside, (SELECT count(*) FROM (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'tags' AS table_name, (SELECT count(*) FROM tags) AS rows_read, (SELECT count(*) FROM tags WHERE user_id IS NULL OR movie_id IS NULL OR tag IS NULL OR ts IS NULL) AS rows_aside, (SELECT count(*) FROM (SELECT user_id FROM tags GROUP BY user_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'genome_tags' AS table_name, (SELECT count(*) FROM genome_tags) AS rows_read, (SELECT count(*) FROM genome_tags WHERE tag_id IN (SELECT tag_id FROM genome_tags GROUP BY tag_id HAVING count(*) > 1)) AS rows_aside, (SELECT count(*) FROM (SELECT tag_id FROM genome_tags GROUP BY tag_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'genome_scores' AS table_name, (SELECT count(*) FROM genome_scores) AS rows_read, (SELECT count(*) FROM genome_scores WHERE movie_id IS NULL OR tag_id IS NULL OR relevance IS NULL) AS rows_aside, (SELECT count(*) FROM (SELECT movie_id FROM genome_scores GROUP BY movie_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'links' AS table_name, (SELECT count(*) FROM links) AS rows_read, (SELECT count(*) FROM links WHERE movie_id IN (SELECT movie_id FROM links GROUP BY movie_id HAVING count(*) > 1)) AS rows_aside, (SELECT count(*) FROM (SELECT movie_id FROM links GROUP BY movie_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'movie_metadata' AS table_name, (SELECT count(*) FROM movie_metadata) AS rows_read, (SELECT count(*) FROM movie_metadata WHERE tmdb_id IN (SELECT tmdb_id FROM movie_metadata GROUP BY tmdb_id HAVING count(*) > 1)) AS rows_aside, (SELECT count(*) FROM (SELECT tmdb_id FROM movie_metadata GROUP BY tmdb_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'interactions' AS table_name, (SELECT count(*) FROM interactions) AS rows_read, 0 AS rows_aside, (SELECT count(*) FROM (SELECT event_id FROM interactions GROUP BY event_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'rating_payloads' AS table_name, (SELECT count(*) FROM rating_payloads) AS rows_read, 0 AS rows_aside, (SELECT count(*) FROM (SELECT payload_id FROM rating_payloads GROUP BY payload_id HAVING count(*) > 1)) AS repeated_keys
)
