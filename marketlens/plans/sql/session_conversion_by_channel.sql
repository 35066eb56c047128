-- Installs whose device's accounts start a session with a purchase at or after the install.
WITH v AS (
  SELECT DISTINCT seq, user_id, item_id, behavior, ts FROM user_behavior
  WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) >= 1800 THEN 1 ELSE 0 END AS new_session
  FROM v),
s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g),
p AS (SELECT user_id, min(ts) AS session_start FROM s GROUP BY user_id, sid HAVING bool_or(behavior = 'buy')),
i AS (SELECT channel,
             EXISTS (SELECT 1 FROM app_signins a WHERE a.device_id = m.user_id AND a.user_id IS NOT NULL) AS linked,
             EXISTS (SELECT 1 FROM app_signins a JOIN p ON p.user_id = a.user_id
                     WHERE a.device_id = m.user_id AND p.session_start * 1000 >= m.ts) AS converted
      FROM marketing_events m WHERE behavior = 'install' AND channel IS NOT NULL)
SELECT channel, count(*) AS installs, count(*) FILTER (WHERE linked) AS linked_installs,
       count(*) FILTER (WHERE converted) AS converted_installs, count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM i GROUP BY channel
