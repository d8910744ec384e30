-- One tag event per (user, movie, tag, time) with the tag's lowest combined-dictionary id.
WITH new AS (SELECT DISTINCT tag FROM tags WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM genome_tags WHERE tag IS NOT NULL)),
dict AS (
  SELECT tag_id, tag, false AS is_new FROM genome_tags
  UNION ALL
  SELECT (SELECT coalesce(max(tag_id), 0) FROM genome_tags) + row_number() OVER (ORDER BY encode(tag)), tag, true FROM new),
ev AS (SELECT DISTINCT user_id, movie_id, tag, ts FROM tags WHERE tag IS NOT NULL),
tag_events AS (SELECT ev.user_id, ev.movie_id, ev.tag, CAST(ev.ts AS TIMESTAMP) AS ts, d.tag_id
               FROM ev LEFT JOIN (SELECT tag, min(tag_id) AS tag_id FROM dict GROUP BY tag) d USING (tag))
SELECT * FROM tag_events
