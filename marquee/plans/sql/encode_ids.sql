-- Dense codes in ascending numeric order for rating users and vocabulary movies.
WITH vocab AS (SELECT movie_id, bool_or(rated) AS rated, bool_or(tagged) AS tagged FROM (
  SELECT DISTINCT movie_id, true AS rated, false AS tagged FROM ratings
  UNION ALL SELECT DISTINCT s.movie_id, false, true FROM genome_scores s JOIN genome_tags g USING (tag_id)) GROUP BY movie_id)
SELECT 'user' AS kind, user_id AS id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT user_id FROM ratings)
UNION ALL
SELECT 'movie', movie_id, CAST(row_number() OVER (ORDER BY movie_id) - 1 AS INTEGER) FROM vocab
