-- First and last five rating rows by user, movie, time, rating (null first).
(SELECT 'head' AS part, CAST(row_number() OVER (ORDER BY user_id, movie_id, ts, rating NULLS FIRST) AS INTEGER) AS n,
        user_id, movie_id, rating, ts
 FROM ratings ORDER BY user_id, movie_id, ts, rating NULLS FIRST LIMIT 5)
UNION ALL
(SELECT 'tail', CAST(row_number() OVER (ORDER BY user_id DESC, movie_id DESC, ts DESC, rating DESC NULLS LAST) AS INTEGER),
        user_id, movie_id, rating, ts
 FROM ratings ORDER BY user_id DESC, movie_id DESC, ts DESC, rating DESC NULLS LAST LIMIT 5)
