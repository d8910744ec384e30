-- Valid current quality scores per genre of the judged movie.
WITH known AS (SELECT user_id FROM ratings UNION SELECT user_id FROM tags),
q AS (SELECT movie_id, quality FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM interactions WHERE kind = 'quality' AND user_id IN (SELECT user_id FROM known) AND movie_id IN (SELECT movie_id FROM movies))
  WHERE rn = 1 AND quality BETWEEN 1 AND 5),
g AS (SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies WHERE genres IS NOT NULL)
SELECT genre, count(*) AS judgements, avg(quality) AS avg_quality,
       avg((quality <= 2)::INT) AS bad_share, avg((quality >= 4)::INT) AS good_share
FROM q JOIN g USING (movie_id) GROUP BY genre
