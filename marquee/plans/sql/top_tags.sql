-- The 20 most frequent tag texts, ties to the text first by bytes.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INTEGER) AS rank, tag, count(*)::BIGINT AS count
FROM tags WHERE tag IS NOT NULL GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 20
