-- Adjacent failures in event order less than 2 seconds apart.
WITH x AS (
  SELECT user_id, seq, ts, coalesce(event_type = 'fail', false) AS fail,
         lag(seq) OVER w AS pseq, lag(ts) OVER w AS pts, lag(coalesce(event_type = 'fail', false)) OVER w AS pfail
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, pseq AS first_seq, seq AS second_seq, pts AS first_time, ts AS last_time,
       format('login fail  2 time in {}   to   {}', pts, ts) AS msg
FROM x WHERE fail AND pfail AND ts - pts < 2
