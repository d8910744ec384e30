-- The 20 movies with the most current ratings, ranked again by ascending mean.
WITH cur AS (
  SELECT movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn
    FROM ratings) WHERE rn = 1
), top AS (
  SELECT movie_id, count(rating) AS total_ratings, avg(rating) AS avg_rating FROM cur
  GROUP BY movie_id ORDER BY count(rating) DESC, movie_id LIMIT 20
)
SELECT t.movie_id, m.title, t.total_ratings::BIGINT AS total_ratings, t.avg_rating,
       CAST(row_number() OVER (ORDER BY t.avg_rating, t.movie_id) AS INTEGER) AS rank_by_mean
FROM top t LEFT JOIN movies m USING (movie_id)
