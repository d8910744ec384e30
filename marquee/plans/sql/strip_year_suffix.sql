-- Titles without only a final whitespace-separated (dddd) year.
SELECT movie_id,
       regexp_replace(regexp_replace(title, '\s+\([0-9]{4}\)\s*$', ''), '^\s+|\s+$', '', 'g') AS display_title
FROM movies
