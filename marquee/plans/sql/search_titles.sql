-- Literal case-insensitive title search: ten lowest ids per query, with tags, rounded mean and poster.
WITH new AS (SELECT DISTINCT tag FROM tags WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM genome_tags WHERE tag IS NOT NULL)),
dict AS (
  SELECT tag_id, tag FROM genome_tags
  UNION ALL
  SELECT (SELECT coalesce(max(tag_id), 0) FROM genome_tags) + row_number() OVER (ORDER BY encode(tag)), tag FROM new),
ev AS (SELECT DISTINCT t.movie_id, d.tag_id FROM tags t JOIN (SELECT tag, min(tag_id) AS tag_id FROM dict GROUP BY tag) d USING (tag)),
edges AS (SELECT DISTINCT movie_id, tag_id FROM genome_scores UNION SELECT movie_id, tag_id FROM ev),
lists AS (SELECT e.movie_id, list_sort(list(DISTINCT d.tag)) AS tags FROM edges e JOIN dict d USING (tag_id)
          WHERE d.tag IS NOT NULL GROUP BY e.movie_id),
numbered AS (SELECT title, row_number() OVER (ORDER BY movie_id) - 1 AS i FROM movies),
q AS (SELECT DISTINCT query FROM (
        SELECT CASE WHEN len(regexp_split_to_array(trim(title), '\s+')) >= 2
                    THEN regexp_split_to_array(trim(title), '\s+')[2] END AS query
        FROM numbered WHERE i % 500 = 0
        UNION ALL SELECT unnest(['a.k.a.', '(19', '夜', 'ZZZQ'])) WHERE query IS NOT NULL),
hits AS (SELECT q.query, m.movie_id, m.title,
                row_number() OVER (PARTITION BY q.query ORDER BY m.movie_id) AS rk
         FROM q JOIN movies m ON contains(lower(m.title), lower(q.query))),
cur AS (SELECT movie_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1),
means AS (SELECT movie_id, avg(rating) AS mean FROM cur GROUP BY movie_id)
SELECT h.query, CAST(h.rk AS INTEGER) AS rank, h.movie_id, h.title, coalesce(l.tags, []::VARCHAR[]) AS tags,
       floor(coalesce(means.mean, 0) * 100 + 0.5) / 100 AS avg_rating,
       'https://images.example.org/w500' || NULLIF(md.poster_path, '') AS poster_url
FROM hits h LEFT JOIN lists l USING (movie_id) LEFT JOIN means USING (movie_id)
LEFT JOIN links lk USING (movie_id) LEFT JOIN movie_metadata md ON md.tmdb_id = lk.tmdb_id
WHERE h.rk <= 10
