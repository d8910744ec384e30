-- The ten genres held by the most movies; repeats and the no-genre marker count.
WITH g AS (SELECT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, genre) AS INTEGER) AS rank, genre, count(*)::BIGINT AS count
FROM g GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 10
