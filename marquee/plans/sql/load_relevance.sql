-- One relevance edge per scored (movie, tag): the row last in file order.
WITH pos AS (SELECT *, row_number() OVER () AS p FROM genome_scores),
rel AS (SELECT movie_id, tag_id, relevance FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id, tag_id ORDER BY p DESC) AS rn FROM pos) WHERE rn = 1)
SELECT * FROM rel
