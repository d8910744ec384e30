-- Dictionary names held by more than one id.
SELECT tag, list_sort(list(tag_id)) AS tag_ids, count(*)::BIGINT AS n
FROM genome_tags WHERE tag IS NOT NULL GROUP BY tag HAVING count(*) > 1
