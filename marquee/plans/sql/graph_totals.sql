-- Catalogue rows, distinct movie ids, rating edges and users.
SELECT (SELECT count(*) FROM movies)::BIGINT AS movie_rows, (SELECT count(DISTINCT movie_id) FROM movies)::BIGINT AS distinct_movie_ids,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings))::BIGINT AS rating_edges,
       (SELECT count(DISTINCT user_id) FROM ratings)::BIGINT AS users
