-- Genome score rows with their dictionary tag names.
SELECT s.movie_id, s.tag_id, g.tag, s.relevance FROM genome_scores s JOIN genome_tags g USING (tag_id)
