-- Records arriving behind the running maximum event time, with missed windows.
WITH v AS (SELECT DISTINCT seq, ts FROM user_behavior WHERE ts IS NOT NULL),
w AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM v),
l AS (
  SELECT seq, ts, wm,
         greatest(least((ts + 3600) // 300, wm // 300) - ((ts + 1 + 299) // 300) + 1, 0) AS missed
  FROM w WHERE ts < wm)
SELECT seq, ts, wm AS watermark, wm - ts AS lag_seconds, CAST(missed AS INTEGER) AS windows_missed,
       missed = 12 AS fully_lost
FROM l
