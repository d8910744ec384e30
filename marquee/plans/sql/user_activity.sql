-- Per user over current ratings: movies rated, mean and sample deviation.
WITH cur AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn
    FROM ratings) WHERE rn = 1)
SELECT user_id, count(rating)::BIGINT AS total_movies_rated, avg(rating) AS avg_user_rating,
       stddev_samp(rating) AS std_user_rating
FROM cur GROUP BY user_id
