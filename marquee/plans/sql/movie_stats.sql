-- Per rated movie over current ratings: count, mean, sample deviation, distinct raters.
WITH cur AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn
    FROM ratings) WHERE rn = 1)
SELECT movie_id, count(rating)::BIGINT AS total_ratings, avg(rating) AS avg_rating,
       stddev_samp(rating) AS std_rating, count(DISTINCT CASE WHEN rating IS NOT NULL THEN user_id END)::BIGINT AS total_users
FROM cur GROUP BY movie_id
