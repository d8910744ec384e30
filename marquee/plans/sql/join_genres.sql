-- Genre lists joined back with the pipe; null genres give ''.
SELECT movie_id, coalesce(array_to_string(string_split(genres, '|'), '|'), '') AS genres_text FROM movies
