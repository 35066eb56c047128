-- Sessions per shopper split by 30 minutes of inactivity.
WITH v AS (
  SELECT DISTINCT seq, user_id, item_id, behavior, ts FROM user_behavior
  WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) >= 1800 THEN 1 ELSE 0 END AS new_session
  FROM v),
s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS records,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(DISTINCT item_id) AS items
FROM s GROUP BY user_id, sid
