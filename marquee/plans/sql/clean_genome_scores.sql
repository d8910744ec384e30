-- Complete genome score rows, relevance as a 4-byte float.
SELECT movie_id, tag_id, CAST(relevance AS FLOAT) AS relevance FROM genome_scores
WHERE movie_id IS NOT NULL AND tag_id IS NOT NULL AND relevance IS NOT NULL
