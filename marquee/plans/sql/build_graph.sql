-- Row counts of the graph tables built from the raw inputs.
WITH new AS (SELECT DISTINCT tag FROM tags WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM genome_tags WHERE tag IS NOT NULL)),
dict AS (SELECT tag_id, tag FROM genome_tags
         UNION ALL SELECT (SELECT coalesce(max(tag_id), 0) FROM genome_tags) + row_number() OVER (ORDER BY encode(tag)), tag FROM new),
low AS (SELECT tag, min(tag_id) AS keep FROM dict WHERE tag IS NOT NULL GROUP BY tag),
remap AS (SELECT d.tag_id, l.keep FROM dict d JOIN low l USING (tag)),
ev AS (SELECT DISTINCT t.user_id, t.movie_id, t.tag, t.ts, l.keep AS tag_id FROM tags t JOIN low l USING (tag)),
pairs AS (SELECT DISTINCT s.movie_id, coalesce(r.keep, s.tag_id) AS tag_id FROM genome_scores s LEFT JOIN remap r USING (tag_id)
          WHERE s.relevance IS NOT NULL AND s.tag_id IN (SELECT tag_id FROM genome_tags)
          UNION SELECT movie_id, tag_id FROM ev),
stub AS (SELECT DISTINCT movie_id FROM (SELECT movie_id FROM ratings UNION ALL SELECT movie_id FROM tags WHERE tag IS NOT NULL
                                        UNION ALL SELECT movie_id FROM genome_scores)
         WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies))
SELECT 'users' AS graph_table, (SELECT count(*) FROM (SELECT user_id FROM ratings UNION SELECT user_id FROM tags WHERE tag IS NOT NULL))::BIGINT AS row_count
UNION ALL SELECT 'movies', ((SELECT count(*) FROM movies) + (SELECT count(*) FROM stub))::BIGINT
UNION ALL SELECT 'tags', (SELECT count(*) FROM dict)::BIGINT
UNION ALL SELECT 'rating_edges', (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings))::BIGINT
UNION ALL SELECT 'tag_events', (SELECT count(*) FROM ev)::BIGINT
UNION ALL SELECT 'movie_tags', (SELECT count(*) FROM pairs)::BIGINT
