-- Distinct user tag texts and whether the dictionary holds each exactly.
SELECT DISTINCT tag, tag IN (SELECT tag FROM genome_tags WHERE tag IS NOT NULL) AS in_dictionary
FROM tags WHERE tag IS NOT NULL
