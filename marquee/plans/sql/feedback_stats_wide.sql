-- One row per movie with feedback: a count per standard type, and all other edges, untyped ones too, as other.
WITH known AS (SELECT user_id FROM ratings UNION SELECT user_id FROM tags),
fb AS (SELECT user_id, movie_id, feedback_type, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM interactions WHERE kind = 'feedback' AND user_id IN (SELECT user_id FROM known)
    AND movie_id IN (SELECT movie_id FROM movies)) WHERE rn = 1)
SELECT movie_id,
       count(*) FILTER (feedback_type = 'like') AS "like",
       count(*) FILTER (feedback_type = 'dislike') AS dislike,
       count(*) FILTER (feedback_type = 'save_for_later') AS save_for_later,
       count(*) FILTER (feedback_type = 'not_interested') AS not_interested,
       count(*) FILTER (feedback_type IS NULL OR feedback_type NOT IN ('like', 'dislike', 'save_for_later', 'not_interested')) AS other
FROM fb GROUP BY movie_id
