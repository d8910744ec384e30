-- Ratings, mean and distinct raters per month, without gaps.
WITH r AS (SELECT DISTINCT user_id, movie_id, rating, ts, (substr(ts, 1, 7) || '-01')::DATE AS month FROM ratings WHERE rating IS NOT NULL),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM r)
SELECT m.month, count(r.rating) AS ratings, avg(r.rating) AS avg_rating, count(DISTINCT r.user_id) AS raters
FROM m LEFT JOIN r ON r.month = m.month GROUP BY m.month
