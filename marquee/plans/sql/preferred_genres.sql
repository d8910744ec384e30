-- Each known user's three genres with the highest mean rating.
WITH e AS (SELECT user_id, movie_id, rating FROM (SELECT user_id, movie_id, rating, ts FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1) WHERE rating IS NOT NULL),
g AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL),
m AS (SELECT e.user_id, g.genre, avg(e.rating) AS mean FROM e JOIN g USING (movie_id)
      WHERE g.genre <> '(no genres listed)' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mean DESC, encode(genre)) AS rk FROM m),
l AS (SELECT user_id, list(genre ORDER BY rk) AS preferred FROM r WHERE rk <= 3 GROUP BY user_id),
known AS (SELECT user_id FROM ratings UNION SELECT user_id FROM tags)
SELECT k.user_id, coalesce(l.preferred, []::VARCHAR[]) AS preferred FROM known k LEFT JOIN l USING (user_id)
