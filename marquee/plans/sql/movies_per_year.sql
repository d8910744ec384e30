-- Catalogue movies per release year.
SELECT year, count(*)::BIGINT AS movie_count FROM (
  SELECT TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year FROM movies)
WHERE year IS NOT NULL GROUP BY year
