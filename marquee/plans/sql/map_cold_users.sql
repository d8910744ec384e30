-- Unknown user ids wrapped into the known range and moved up to the next known id.
WITH known AS (SELECT DISTINCT user_id FROM ratings),
b AS (SELECT min(user_id) AS lo, max(user_id) AS hi FROM known),
probes AS (SELECT user_id FROM interactions WHERE user_id IS NOT NULL UNION SELECT user_id FROM rating_payloads),
w AS (SELECT p.user_id, p.user_id IN (SELECT user_id FROM known) AS known,
             CASE WHEN p.user_id IN (SELECT user_id FROM known) THEN p.user_id
                  ELSE b.lo + (((p.user_id - b.lo) % (b.hi - b.lo + 1)) + (b.hi - b.lo + 1)) % (b.hi - b.lo + 1) END AS w
      FROM probes p, b)
SELECT w.user_id, (SELECT min(k.user_id) FROM known k WHERE k.user_id >= w.w) AS mapped_user_id, w.known FROM w
