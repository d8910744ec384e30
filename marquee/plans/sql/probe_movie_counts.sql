-- Title and distinct raters of probe ids: movie 1, every 101st catalogue id (first included), -1.
WITH n AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS i FROM movies),
probes AS (SELECT movie_id FROM n WHERE i % 101 = 0 UNION SELECT 1 UNION SELECT -1)
SELECT m.movie_id, m.title, count(DISTINCT r.user_id)::BIGINT AS rating_edges
FROM movies m JOIN ratings r USING (movie_id) WHERE m.movie_id IN (SELECT movie_id FROM probes)
GROUP BY m.movie_id, m.title
