-- Relevance edges plus an edge for every event pair not yet linked.
WITH new AS (SELECT DISTINCT tag FROM tags WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM genome_tags WHERE tag IS NOT NULL)),
dict AS (
  SELECT tag_id, tag, false AS is_new FROM genome_tags
  UNION ALL
  SELECT (SELECT coalesce(max(tag_id), 0) FROM genome_tags) + row_number() OVER (ORDER BY encode(tag)), tag, true FROM new),
ev AS (SELECT DISTINCT user_id, movie_id, tag, ts FROM tags WHERE tag IS NOT NULL),
tag_events AS (SELECT ev.user_id, ev.movie_id, ev.tag, CAST(ev.ts AS TIMESTAMP) AS ts, d.tag_id
               FROM ev LEFT JOIN (SELECT tag, min(tag_id) AS tag_id FROM dict GROUP BY tag) d USING (tag)),
pos AS (SELECT *, row_number() OVER () AS p FROM genome_scores),
rel AS (SELECT movie_id, tag_id, relevance FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id, tag_id ORDER BY p DESC) AS rn FROM pos) WHERE rn = 1),
pairs AS (SELECT DISTINCT movie_id, tag_id FROM tag_events)
SELECT coalesce(r.movie_id, p.movie_id) AS movie_id, coalesce(r.tag_id, p.tag_id) AS tag_id, r.relevance,
       p.movie_id IS NOT NULL AS from_events
FROM rel r FULL JOIN pairs p ON r.movie_id = p.movie_id AND r.tag_id = p.tag_id
