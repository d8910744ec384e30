-- One dictionary tag per (user, movie): the latest, ties to the text sorting last.
WITH ids AS (SELECT tag, min(tag_id) AS tag_id FROM genome_tags GROUP BY tag),
c AS (SELECT t.*, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, encode(tag) DESC) AS rn
      FROM tags t WHERE tag IN (SELECT tag FROM ids))
SELECT c.user_id, c.movie_id, c.tag, ids.tag_id, CAST(c.ts AS TIMESTAMP) AS ts FROM c JOIN ids USING (tag) WHERE rn = 1
