-- Tag nodes by name with the lowest dictionary id holding the exact name.
SELECT t.tag, g.tag_id FROM (SELECT DISTINCT tag FROM tags WHERE tag IS NOT NULL) t
LEFT JOIN (SELECT tag, min(tag_id) AS tag_id FROM genome_tags GROUP BY tag) g USING (tag)
