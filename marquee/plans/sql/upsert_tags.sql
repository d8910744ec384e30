-- Tag nodes plus dictionary names, each with its lowest combined-dictionary id.
WITH new AS (SELECT DISTINCT tag FROM tags WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM genome_tags WHERE tag IS NOT NULL)),
dict AS (
  SELECT tag_id, tag, false AS is_new FROM genome_tags
  UNION ALL
  SELECT (SELECT coalesce(max(tag_id), 0) FROM genome_tags) + row_number() OVER (ORDER BY encode(tag)), tag, true FROM new)
SELECT d.tag, d.tag_id, n.tag IS NULL AS inserted
FROM (SELECT tag, min(tag_id) AS tag_id FROM dict WHERE tag IS NOT NULL GROUP BY tag) d
LEFT JOIN (SELECT DISTINCT tag FROM tags WHERE tag IS NOT NULL) n USING (tag)
