-- Failure episodes in event order: more than two failures within 2 s of the first,
-- cancelled by any other event inside the episode.
WITH RECURSIVE x AS (
  SELECT user_id, ts AS s, seq, coalesce(event_type = 'fail', false) AS fail,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS n
  FROM login_events),
r AS (
  SELECT user_id, n, s, CASE WHEN fail THEN s END AS t0, CASE WHEN fail THEN n END AS episode
  FROM x WHERE n = 1
  UNION ALL
  SELECT x.user_id, x.n, x.s,
         CASE WHEN NOT x.fail THEN NULL WHEN r.t0 IS NOT NULL AND x.s <= r.t0 + 2 THEN r.t0 ELSE x.s END,
         CASE WHEN NOT x.fail THEN NULL WHEN r.t0 IS NOT NULL AND x.s <= r.t0 + 2 THEN r.episode ELSE x.n END
  FROM r JOIN x ON x.user_id = r.user_id AND x.n = r.n + 1),
g AS (
  SELECT user_id, min(s) AS first_time, max(s) AS last_time, count(*) AS cnt, max(n) AS last_n
  FROM r WHERE episode IS NOT NULL GROUP BY user_id, episode),
b AS (
  SELECT g.user_id, first_time, last_time, cnt
  FROM g LEFT JOIN x ON x.user_id = g.user_id AND x.n = g.last_n + 1
  WHERE cnt > 2 AND (x.s IS NULL OR x.fail OR x.s > first_time + 2))
SELECT user_id, first_time, last_time, cnt AS fail_count, format('login fail in 2s for {} times.', cnt) AS msg
FROM b
