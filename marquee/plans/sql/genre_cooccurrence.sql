-- Pairs of genres with the number of movies that have both.
WITH g AS (SELECT row_number() OVER () AS i, list_distinct(string_split(genres, '|')) AS gs FROM movies WHERE genres IS NOT NULL),
e AS (SELECT i, unnest(gs) AS genre FROM g)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM e a JOIN e b ON a.i = b.i AND encode(a.genre) < encode(b.genre)
WHERE a.genre <> '(no genres listed)' AND b.genre <> '(no genres listed)' GROUP BY ALL
