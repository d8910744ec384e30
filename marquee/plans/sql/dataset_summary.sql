-- One-row summary: movies before and after the support filter, rating rows, users, dictionary tags.
WITH cur AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn
    FROM ratings) WHERE rn = 1),
st AS (SELECT movie_id, count(rating) AS total_ratings FROM cur GROUP BY movie_id)
SELECT (SELECT count(*) FROM movies)::BIGINT AS movies_total,
       (SELECT count(*) FROM movies m JOIN st USING (movie_id) WHERE total_ratings >= 10)::BIGINT AS movies_kept,
       (SELECT count(*) FROM ratings)::BIGINT AS rating_rows,
       (SELECT count(DISTINCT user_id) FROM ratings)::BIGINT AS distinct_users,
       (SELECT count(*) FROM genome_tags)::BIGINT AS genome_tag_count,
       (SELECT count(DISTINCT tag) FROM genome_tags)::BIGINT AS distinct_tag_names
