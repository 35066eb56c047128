-- Lateness of each log against the running maximum event time in arrival order.
WITH t AS (
  SELECT 'user_behavior' AS table_name, seq, ts AS t FROM (SELECT DISTINCT seq, ts FROM user_behavior WHERE ts IS NOT NULL)
  UNION ALL SELECT 'ad_clicks', seq, ts FROM ad_clicks WHERE ts IS NOT NULL
  UNION ALL SELECT 'marketing_events', seq, ts // 1000 FROM marketing_events WHERE ts IS NOT NULL
  UNION ALL SELECT 'login_events', seq, ts FROM login_events WHERE ts IS NOT NULL
  UNION ALL SELECT 'order_events', seq, ts FROM order_events WHERE ts IS NOT NULL),
l AS (SELECT table_name, t, max(t) OVER (PARTITION BY table_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t AS lag FROM t)
SELECT table_name, count(*) AS records, count(*) FILTER (WHERE lag > 0) AS late_records,
       coalesce(max(lag) FILTER (WHERE lag > 0), 0) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 60) AS late_over_60s, count(*) FILTER (WHERE lag > 3600) AS late_over_3600s
FROM l GROUP BY table_name
