-- Tag matrix standardised per tag with the population deviation over the vocabulary (0 becomes 1).
WITH vocab AS (SELECT movie_id, bool_or(rated) AS rated, bool_or(tagged) AS tagged FROM (
  SELECT DISTINCT movie_id, true AS rated, false AS tagged FROM ratings
  UNION ALL SELECT DISTINCT s.movie_id, false, true FROM genome_scores s JOIN genome_tags g USING (tag_id)) GROUP BY movie_id),
mt AS (SELECT s.movie_id, g.tag, s.relevance FROM genome_scores s JOIN genome_tags g USING (tag_id)),
cols AS (SELECT tag, CAST(row_number() OVER (ORDER BY encode(tag)) AS INTEGER) AS col
         FROM (SELECT DISTINCT tag FROM mt WHERE relevance IS NOT NULL)),
vals AS (SELECT movie_id, tag, avg(relevance) AS v FROM mt WHERE relevance IS NOT NULL GROUP BY 1, 2),
matrix AS (SELECT vocab.movie_id, cols.col, cols.tag, coalesce(vals.v, 0.0) AS value
           FROM vocab CROSS JOIN cols LEFT JOIN vals ON vals.movie_id = vocab.movie_id AND vals.tag = cols.tag),
sc AS (SELECT tag, avg(value) AS mean, CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS std
       FROM matrix GROUP BY tag)
SELECT m.movie_id, m.tag, (m.value - sc.mean) / sc.std AS scaled, sc.mean, sc.std FROM matrix m JOIN sc USING (tag)
