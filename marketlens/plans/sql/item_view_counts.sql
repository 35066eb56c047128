-- Views per item for each 1-hour window sliding 5 minutes.
WITH v AS (
  SELECT DISTINCT seq, item_id, ts FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL)
SELECT item_id, make_timestamp((ts // 300 + 1 + i) * 300 * 1000000) AS window_end, count(*) AS cnt
FROM v, range(12) r(i) GROUP BY 1, 2
