-- Movies that are rated or carry a dictionary tag score, and which source holds them.
WITH vocab AS (SELECT movie_id, bool_or(rated) AS rated, bool_or(tagged) AS tagged FROM (
  SELECT DISTINCT movie_id, true AS rated, false AS tagged FROM ratings
  UNION ALL SELECT DISTINCT s.movie_id, false, true FROM genome_scores s JOIN genome_tags g USING (tag_id)) GROUP BY movie_id)
SELECT * FROM vocab
