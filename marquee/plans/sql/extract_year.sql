-- First (dddd) of each title as an integer.
SELECT movie_id, TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year FROM movies
