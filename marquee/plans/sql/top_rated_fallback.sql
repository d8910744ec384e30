-- The three best-mean movies with more than ten rating edges, at 3.5.
WITH e AS (SELECT user_id, movie_id, rating, ts FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1),
st AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM e GROUP BY movie_id HAVING count(*) > 10),
top AS (SELECT *, row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, rating_count DESC, movie_id) AS rk FROM st)
SELECT CAST(rk AS INTEGER) AS rank, t.movie_id, m.title,
       CASE WHEN m.movie_id IS NULL THEN NULL WHEN m.genres IS NULL THEN []::VARCHAR[] ELSE string_split(m.genres, '|') END AS genres,
       t.rating_count::BIGINT AS rating_count, t.avg_rating, 3.5 AS predicted_rating
FROM top t LEFT JOIN movies m USING (movie_id) WHERE rk <= 3
