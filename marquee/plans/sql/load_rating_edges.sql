-- One rating edge per (user, movie): latest text timestamp, ties to the higher rating, null last.
SELECT user_id, movie_id, rating, CAST(ts AS TIMESTAMP) AS ts FROM (SELECT user_id, movie_id, rating, ts FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1)
