-- The first million non-null rating edges in (user, movie) order.
SELECT user_id, movie_id, rating FROM (SELECT user_id, movie_id, rating, ts FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1) WHERE rating IS NOT NULL ORDER BY user_id, movie_id LIMIT 1000000
