-- Whether each interaction user id is a known user.
SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM ratings UNION SELECT user_id FROM tags) AS known
FROM interactions WHERE user_id IS NOT NULL
