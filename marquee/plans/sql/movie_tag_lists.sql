-- Distinct tag names over each catalogue movie's edges, sorted; empty when none.
WITH new AS (SELECT DISTINCT tag FROM tags WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM genome_tags WHERE tag IS NOT NULL)),
dict AS (
  SELECT tag_id, tag FROM genome_tags
  UNION ALL
  SELECT (SELECT coalesce(max(tag_id), 0) FROM genome_tags) + row_number() OVER (ORDER BY encode(tag)), tag FROM new),
ev AS (SELECT DISTINCT t.movie_id, d.tag_id FROM tags t JOIN (SELECT tag, min(tag_id) AS tag_id FROM dict GROUP BY tag) d USING (tag)),
edges AS (SELECT DISTINCT movie_id, tag_id FROM genome_scores UNION SELECT movie_id, tag_id FROM ev),
lists AS (SELECT e.movie_id, list_sort(list(DISTINCT d.tag)) AS tags FROM edges e JOIN dict d USING (tag_id)
          WHERE d.tag IS NOT NULL GROUP BY e.movie_id)
SELECT m.movie_id, coalesce(l.tags, []::VARCHAR[]) AS tags, CAST(len(coalesce(l.tags, []::VARCHAR[])) AS INTEGER) AS n_tags
FROM movies m LEFT JOIN lists l USING (movie_id)
