-- Catalogue rows for every 97th distinct rated movie id (first included), plus ids 0 and -1.
WITH rated AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS i
               FROM (SELECT DISTINCT movie_id FROM ratings)),
probes AS (SELECT movie_id FROM rated WHERE i % 97 = 0 UNION ALL SELECT 0 UNION ALL SELECT -1 UNION ALL SELECT 0)
SELECT * FROM movies WHERE movie_id IN (SELECT movie_id FROM probes)
