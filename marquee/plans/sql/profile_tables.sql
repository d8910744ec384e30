-- Row count, type and null count of every column of the nine raw tables.
SELECT CAST(table_name AS VARCHAR) AS table_name, CAST(position AS INTEGER) AS position, column_name, data_type, row_count, null_count FROM (
SELECT 'movies' AS table_name, 1 AS position, 'movie_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, (count(*) - count(movie_id))::BIGINT AS null_count FROM movies
UNION ALL
SELECT 'movies', 2, 'title', 'string', count(*)::BIGINT, (count(*) - count(title))::BIGINT FROM movies
UNION ALL
SELECT 'movies', 3, 'genres', 'string', count(*)::BIGINT, (count(*) - count(genres))::BIGINT FROM movies
UNION ALL
SELECT 'ratings', 1, 'user_id', 'bigint', count(*)::BIGINT, (count(*) - count(user_id))::BIGINT FROM ratings
UNION ALL
SELECT 'ratings', 2, 'movie_id', 'bigint', count(*)::BIGINT, (count(*) - count(movie_id))::BIGINT FROM ratings
UNION ALL
SELECT 'ratings', 3, 'rating', 'double', count(*)::BIGINT, (count(*) - count(rating))::BIGINT FROM ratings
UNION ALL
SELECT 'ratings', 4, 'ts', 'string', count(*)::BIGINT, (count(*) - count(ts))::BIGINT FROM ratings
UNION ALL
SELECT 'tags', 1, 'user_id', 'bigint', count(*)::BIGINT, (count(*) - count(user_id))::BIGINT FROM tags
UNION ALL
SELECT 'tags', 2, 'movie_id', 'bigint', count(*)::BIGINT, (count(*) - count(movie_id))::BIGINT FROM tags
UNION ALL
SELECT 'tags', 3, 'tag', 'string', count(*)::BIGINT, (count(*) - count(tag))::BIGINT FROM tags
UNION ALL
SELECT 'tags', 4, 'ts', 'string', count(*)::BIGINT, (count(*) - count(ts))::BIGINT FROM tags
UNION ALL
SELECT 'genome_tags', 1, 'tag_id', 'bigint', count(*)::BIGINT, (count(*) - count(tag_id))::BIGINT FROM genome_tags
UNION ALL
SELECT 'genome_tags', 2, 'tag', 'string', count(*)::BIGINT, (count(*) - count(tag))::BIGINT FROM genome_tags
UNION ALL
SELECT 'genome_scores', 1, 'movie_id', 'bigint', count(*)::BIGINT, (count(*) - count(movie_id))::BIGINT FROM genome_scores
UNION ALL
SELECT 'genome_scores', 2, 'tag_id', 'bigint', count(*)::BIGINT, (count(*) - count(tag_id))::BIGINT FROM genome_scores
UNION ALL
SELECT 'genome_scores', 3, 'relevance', 'double', count(*)::BIGINT, (count(*) - count(relevance))::BIGINT FROM genome_scores
UNION ALL
SELECT 'links', 1, 'movie_id', 'bigint', count(*)::BIGINT, (count(*) - count(movie_id))::BIGINT FROM links
UNION ALL
SELECT 'links', 2, 'imdb_id', 'bigint', count(*)::BIGINT, (count(*) - count(imdb_id))::BIGINT FROM links
UNION ALL
SELECT 'links', 3, 'tmdb_id', 'bigint', count(*)::BIGINT, (count(*) - count(tmdb_id))::BIGINT FROM links
UNION ALL
SELECT 'movie_metadata', 1, 'tmdb_id', 'bigint', count(*)::BIGINT, (count(*) - count(tmdb_id))::BIGINT FROM movie_metadata
UNION ALL
SELECT 'movie_metadata', 2, 'poster_path', 'string', count(*)::BIGINT, (count(*) - count(poster_path))::BIGINT FROM movie_metadata
UNION ALL
SELECT 'movie_metadata', 3, 'overview', 'string', count(*)::BIGINT, (count(*) - count(overview))::BIGINT FROM movie_metadata
UNION ALL
SELECT 'interactions', 1, 'event_id', 'bigint', count(*)::BIGINT, (count(*) - count(event_id))::BIGINT FROM interactions
UNION ALL
SELECT 'interactions', 2, 'ts', 'timestamp_ntz', count(*)::BIGINT, (count(*) - count(ts))::BIGINT FROM interactions
UNION ALL
SELECT 'interactions', 3, 'user_id', 'bigint', count(*)::BIGINT, (count(*) - count(user_id))::BIGINT FROM interactions
UNION ALL
SELECT 'interactions', 4, 'movie_id', 'bigint', count(*)::BIGINT, (count(*) - count(movie_id))::BIGINT FROM interactions
UNION ALL
SELECT 'interactions', 5, 'kind', 'string', count(*)::BIGINT, (count(*) - count(kind))::BIGINT FROM interactions
UNION ALL
SELECT 'interactions', 6, 'rating', 'double', count(*)::BIGINT, (count(*) - count(rating))::BIGINT FROM interactions
UNION ALL
SELECT 'interactions', 7, 'feedback_type', 'string', count(*)::BIGINT, (count(*) - count(feedback_type))::BIGINT FROM interactions
UNION ALL
SELECT 'interactions', 8, 'quality', 'int', count(*)::BIGINT, (count(*) - count(quality))::BIGINT FROM interactions
UNION ALL
SELECT 'rating_payloads', 1, 'payload_id', 'bigint', count(*)::BIGINT, (count(*) - count(payload_id))::BIGINT FROM rating_payloads
UNION ALL
SELECT 'rating_payloads', 2, 'user_id', 'bigint', count(*)::BIGINT, (count(*) - count(user_id))::BIGINT FROM rating_payloads
UNION ALL
SELECT 'rating_payloads', 3, 'received_at', 'timestamp_ntz', count(*)::BIGINT, (count(*) - count(received_at))::BIGINT FROM rating_payloads
UNION ALL
SELECT 'rating_payloads', 4, 'body', 'string', count(*)::BIGINT, (count(*) - count(body))::BIGINT FROM rating_payloads
)
