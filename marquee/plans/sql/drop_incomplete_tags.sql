-- Tag rows before and after dropping nulls in all columns, and in the tag only.
SELECT 'all' AS subset, count(*)::BIGINT AS rows_before,
       count(*) FILTER (WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND tag IS NOT NULL AND ts IS NOT NULL)::BIGINT AS rows_after
FROM tags
UNION ALL
SELECT 'tag', count(*)::BIGINT, count(tag)::BIGINT FROM tags
