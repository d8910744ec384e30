-- Relevance edges moved onto the lowest id of each dictionary name, highest relevance kept.
WITH pos AS (SELECT *, row_number() OVER () AS p FROM genome_scores),
rel AS (SELECT movie_id, tag_id, relevance FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id, tag_id ORDER BY p DESC) AS rn FROM pos) WHERE rn = 1),
keep AS (SELECT g.tag_id, k.keep FROM genome_tags g JOIN (SELECT tag, min(tag_id) AS keep FROM genome_tags WHERE tag IS NOT NULL GROUP BY tag) k USING (tag))
SELECT movie_id, coalesce(keep, rel.tag_id) AS tag_id, max(relevance) AS relevance
FROM rel LEFT JOIN keep USING (tag_id) GROUP BY 1, 2
