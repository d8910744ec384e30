-- The 20 most popular movies: current ratings, support of 10, popularity score.
WITH cur AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY ts DESC, rating DESC NULLS LAST) AS rn
    FROM ratings) WHERE rn = 1
), st AS (
  SELECT movie_id, count(rating) AS total_ratings, avg(rating) AS avg_rating
  FROM cur GROUP BY movie_id
), kept AS (
  SELECT m.movie_id,
         trim(regexp_replace(m.title, '\([0-9]{4}\)', '', 'g'), ' ') AS title,
         s.total_ratings, s.avg_rating
  FROM movies m JOIN st s USING (movie_id)
  WHERE s.total_ratings >= 10
), pop AS (
  SELECT *, total_ratings * avg_rating / (SELECT max(total_ratings) FROM kept) AS popularity_score
  FROM kept
)
SELECT CAST(row_number() OVER (ORDER BY popularity_score DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, total_ratings, avg_rating, popularity_score
FROM pop
ORDER BY popularity_score DESC, movie_id
LIMIT 20
