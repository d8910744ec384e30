-- Vocabulary size and range, probe membership and the rating statistics.
WITH vocab AS (SELECT movie_id, bool_or(rated) AS rated, bool_or(tagged) AS tagged FROM (
  SELECT DISTINCT movie_id, true AS rated, false AS tagged FROM ratings
  UNION ALL SELECT DISTINCT s.movie_id, false, true FROM genome_scores s JOIN genome_tags g USING (tag_id)) GROUP BY movie_id),
e AS (SELECT rating FROM (SELECT user_id, movie_id, rating, ts FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) AS rn FROM ratings) WHERE rn = 1) WHERE rating IS NOT NULL),
st AS (SELECT avg(rating) AS rating_mean, stddev_samp(rating) AS rating_std FROM e),
sm AS (SELECT count(*)::BIGINT AS vocab_size, min(movie_id) AS min_id, max(movie_id) AS max_id FROM vocab),
probes AS (SELECT unnest([1, 2, 3, 100, -1])::BIGINT AS probe_id UNION SELECT max_id FROM sm)
SELECT p.probe_id, p.probe_id IN (SELECT movie_id FROM vocab) AS in_vocabulary, sm.vocab_size, sm.min_id, sm.max_id,
       st.rating_mean, st.rating_std
FROM probes p, sm, st
