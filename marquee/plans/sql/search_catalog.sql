-- Combined search requests (text, tag name, genre), ANDed, twenty lowest ids each, decorated.
WITH q AS (SELECT * FROM (VALUES (0, NULL), (1, 'harbor'), (2, 'The'), (3, 'é'), (4, 'a.k.a.')) t(qi, query)),
tg AS (SELECT ti, g.tag FROM (VALUES (0, NULL), (1, 1), (2, 2), (3, 3), (4, 4)) t(ti, tid) LEFT JOIN genome_tags g ON g.tag_id = t.tid),
gn AS (SELECT * FROM (VALUES (0, NULL), (1, 'Drama'), (2, 'Comedy'), (3, 'Film-Noir'), (4, 'comedy')) t(gi, genre)),
req AS (SELECT CAST(qi * 25 + ti * 5 + gi + 1 AS INTEGER) AS request_id, query, tag, genre FROM q, tg, gn),
new AS (SELECT DISTINCT tag FROM tags WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM genome_tags WHERE tag IS NOT NULL)),
dict AS (SELECT tag_id, tag FROM genome_tags
         UNION ALL SELECT (SELECT coalesce(max(tag_id), 0) FROM genome_tags) + row_number() OVER (ORDER BY encode(tag)), tag FROM new),
ev AS (SELECT DISTINCT t.movie_id, d.tag_id FROM tags t JOIN (SELECT tag, min(tag_id) AS tag_id FROM dict GROUP BY tag) d USING (tag)),
edges AS (SELECT DISTINCT movie_id, tag_id FROM genome_scores UNION SELECT movie_id, tag_id FROM ev),
named AS (SELECT DISTINCT e.movie_id, d.tag FROM edges e JOIN dict d USING (tag_id) WHERE d.tag IS NOT NULL),
lists AS (SELECT movie_id, list_sort(list(tag)) AS tags FROM named GROUP BY movie_id),
hits AS (
  SELECT r.request_id, m.movie_id, m.title,
         CASE WHEN m.genres IS NULL THEN []::VARCHAR[] ELSE string_split(m.genres, '|') END AS genres,
         row_number() OVER (PARTITION BY r.request_id ORDER BY m.movie_id) AS rk
  FROM req r JOIN movies m
    ON (r.query IS NULL OR r.query = '' OR contains(lower(m.title), lower(r.query)))
   AND (r.tag IS NULL OR r.tag = '' OR EXISTS (SELECT 1 FROM named n WHERE n.movie_id = m.movie_id AND n.tag = r.tag))
   AND (r.genre IS NULL OR r.genre = '' OR list_contains(CASE WHEN m.genres IS NULL THEN []::VARCHAR[] ELSE string_split(m.genres, '|') END, r.genre))),
cur AS (SELECT movie_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1),
means AS (SELECT movie_id, avg(rating) AS mean FROM cur GROUP BY movie_id)
SELECT h.request_id, CAST(h.rk AS INTEGER) AS rank, h.movie_id, h.title, h.genres, coalesce(l.tags, []::VARCHAR[]) AS tags,
       floor(coalesce(means.mean, 0) * 100 + 0.5) / 100 AS avg_rating,
       'https://images.example.org/w500' || NULLIF(md.poster_path, '') AS poster_url
FROM hits h LEFT JOIN lists l USING (movie_id) LEFT JOIN means USING (movie_id)
LEFT JOIN links lk USING (movie_id) LEFT JOIN movie_metadata md ON md.tmdb_id = lk.tmdb_id
WHERE h.rk <= 20
