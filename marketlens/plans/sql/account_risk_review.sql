-- Signals of fraud or attack per account, with its address group and purchases.
WITH w AS (SELECT user_id, count(*) AS n FROM (WITH n AS (
  SELECT *, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) AS business_day,
         row_number() OVER (PARTITION BY user_id, ad_id, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) ORDER BY seq) AS click_no
  FROM ad_clicks)
SELECT user_id, ad_id, business_day, seq, 'Click ad over 100 times today.' AS msg FROM n WHERE click_no = 101) GROUP BY 1),
b AS (SELECT user_id, count(*) AS n FROM (WITH RECURSIVE x AS (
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
FROM b) GROUP BY 1),
d AS (SELECT user_id, count(*) AS n FROM (SELECT DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER) AS day, user_id,
       count(*) FILTER (WHERE event_type = 'fail') AS failures,
       count(DISTINCT ip) FILTER (WHERE event_type = 'fail') AS ips,
       count(*) FILTER (WHERE event_type = 'success') AS successes
FROM login_events WHERE ip IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT ip) FILTER (WHERE event_type = 'fail') >= 3) GROUP BY 1),
g AS (WITH RECURSIVE e AS (SELECT DISTINCT user_id, ip FROM login_events WHERE ip IS NOT NULL),
uu AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM e a JOIN e b USING (ip)),
reach(u, v) AS (SELECT u, v FROM uu UNION SELECT reach.u, uu.v FROM reach JOIN uu ON reach.v = uu.u),
g AS (SELECT u, min(v) AS group_id FROM reach GROUP BY u)
SELECT u AS user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g),
a AS (SELECT user_id FROM w UNION SELECT user_id FROM b UNION SELECT user_id FROM d),
f AS (SELECT group_id, count(*) AS flagged FROM a JOIN g USING (user_id) GROUP BY 1),
p AS (SELECT user_id, count(DISTINCT seq) AS n FROM user_behavior WHERE behavior = 'buy' GROUP BY 1)
SELECT a.user_id, coalesce(w.n, 0) AS ad_warnings, coalesce(b.n, 0) AS burst_alerts, coalesce(d.n, 0) AS attacked_days,
       g.group_id, g.group_size, f.flagged AS flagged_in_group, coalesce(p.n, 0) AS purchases
FROM a LEFT JOIN w USING (user_id) LEFT JOIN b USING (user_id) LEFT JOIN d USING (user_id)
     LEFT JOIN g USING (user_id) LEFT JOIN f ON f.group_id = g.group_id LEFT JOIN p ON p.user_id = a.user_id
