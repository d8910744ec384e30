-- Genres split on the pipe; null gives an empty list.
SELECT movie_id,
       CASE WHEN genres IS NULL THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS genre_list,
       CAST(CASE WHEN genres IS NULL THEN 0 ELSE len(string_split(genres, '|')) END AS INTEGER) AS n_genres
FROM movies
