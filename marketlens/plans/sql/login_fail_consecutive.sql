-- A failure whose previous arrival for the account is a failure less than 2 s earlier (signed).
WITH x AS (
  SELECT user_id, seq, ts, coalesce(event_type = 'fail', false) AS fail,
         lag(ts) OVER w AS pts, lag(coalesce(event_type = 'fail', false)) OVER w AS pfail
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, seq, pts AS first_time, ts AS last_time, 'login fail 2 times in 2s' AS msg
FROM x WHERE fail AND pfail AND ts < pts + 2
