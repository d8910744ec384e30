-- Distinct genres without the no-genre marker, numbered in byte order.
WITH g AS (SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY encode(genre)) AS INTEGER) AS position, genre FROM g
WHERE genre <> '(no genres listed)'
