-- Rated-movie stubs refreshed with display titles and genres; new catalogue movies inserted.
WITH st AS (SELECT movie_id, count(rating)::BIGINT AS total_ratings FROM (SELECT user_id, movie_id, rating, ts FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1) GROUP BY movie_id)
SELECT coalesce(m.movie_id, st.movie_id) AS movie_id,
       regexp_replace(regexp_replace(m.title, '\s+\([0-9]{4}\)\s*$', ''), '^\s+|\s+$', '', 'g') AS title,
       CASE WHEN m.movie_id IS NULL THEN NULL WHEN m.genres IS NULL THEN []::VARCHAR[] ELSE string_split(m.genres, '|') END AS genres,
       st.total_ratings
FROM st FULL JOIN movies m ON st.movie_id = m.movie_id
