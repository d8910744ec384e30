-- Processed movies upserted onto the catalogue by id.
WITH cur AS (SELECT user_id, movie_id, rating FROM (SELECT user_id, movie_id, rating, ts FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1)),
st AS (SELECT movie_id, count(rating) AS total_ratings, avg(rating) AS avg_rating FROM cur GROUP BY movie_id),
kept AS (SELECT m.movie_id, trim(regexp_replace(m.title, '\([0-9]{4}\)', '', 'g'), ' ') AS title,
                CASE WHEN m.genres IS NULL THEN []::VARCHAR[] ELSE string_split(m.genres, '|') END AS genres,
                s.total_ratings, s.avg_rating, s.total_ratings AS total_users
         FROM movies m JOIN st s USING (movie_id) WHERE s.total_ratings >= 10),
batch AS (SELECT *, total_ratings * avg_rating / (SELECT max(total_ratings) FROM kept) AS popularity_score FROM kept)
SELECT m.movie_id,
       CASE WHEN b.movie_id IS NOT NULL THEN b.title ELSE m.title END AS title,
       CASE WHEN b.movie_id IS NOT NULL THEN b.genres WHEN m.genres IS NULL THEN []::VARCHAR[] ELSE string_split(m.genres, '|') END AS genres,
       b.total_ratings::BIGINT AS total_ratings, b.avg_rating, b.total_users::BIGINT AS total_users, b.popularity_score
FROM movies m LEFT JOIN batch b USING (movie_id)
