-- Rating-edge counts of requested users and the two thresholds.
WITH ids AS (SELECT user_id FROM interactions WHERE user_id IS NOT NULL UNION SELECT user_id FROM rating_payloads),
c AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT user_id, movie_id FROM ratings) GROUP BY user_id)
SELECT ids.user_id, coalesce(n, 0)::BIGINT AS rating_count, coalesce(n, 0) >= 10 AS has_enough, coalesce(n, 0) >= 5 AS has_enough_client
FROM ids LEFT JOIN c USING (user_id)
