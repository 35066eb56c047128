-- Mean view time per item and sliding hour, rounded down to a second.
WITH v AS (
  SELECT DISTINCT seq, item_id, ts FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL)
SELECT item_id, make_timestamp((ts // 300 + 1 + i) * 300 * 1000000) AS window_end,
       count(*) AS views, CAST(sum(ts) // count(*) AS BIGINT) AS mean_ts
FROM v, range(12) r(i) GROUP BY 1, 2
