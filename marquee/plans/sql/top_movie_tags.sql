-- The ten most relevant dictionary tags per movie, nulls last, ties to the lower id.
WITH pos AS (SELECT *, row_number() OVER () AS p FROM genome_scores),
rel AS (SELECT movie_id, tag_id, relevance FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id, tag_id ORDER BY p DESC) AS rn FROM pos) WHERE rn = 1),
r AS (SELECT rel.*, g.tag, row_number() OVER (PARTITION BY movie_id ORDER BY relevance DESC NULLS LAST, tag_id) AS rk
      FROM rel JOIN genome_tags g USING (tag_id))
SELECT movie_id, CAST(rk AS INTEGER) AS rank, tag_id, tag, relevance FROM r WHERE rk <= 10
