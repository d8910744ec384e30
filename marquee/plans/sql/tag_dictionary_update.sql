-- Dictionary plus unknown user tags numbered after the largest id in byte order.
WITH new AS (SELECT DISTINCT tag FROM tags WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM genome_tags WHERE tag IS NOT NULL)),
dict AS (
  SELECT tag_id, tag, false AS is_new FROM genome_tags
  UNION ALL
  SELECT (SELECT coalesce(max(tag_id), 0) FROM genome_tags) + row_number() OVER (ORDER BY encode(tag)), tag, true FROM new)
SELECT tag_id, tag, is_new FROM dict
