-- New user ids after the largest existing one, in (ts, event_id) order of sign-up requests.
WITH req AS (SELECT event_id, min(ts) AS ts FROM interactions WHERE kind = 'signup' GROUP BY event_id),
top AS (SELECT coalesce(max(user_id), 0) AS m FROM (SELECT user_id FROM ratings UNION ALL SELECT user_id FROM tags))
SELECT event_id, (SELECT m FROM top) + row_number() OVER (ORDER BY ts, event_id) AS user_id FROM req
