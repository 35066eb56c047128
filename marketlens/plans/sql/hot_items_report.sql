-- Printable leaderboard per window for the top five items.
WITH v AS (
  SELECT DISTINCT seq, item_id, ts FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL),
c AS (
  SELECT item_id, (ts // 300 + 1 + i) * 300 AS we, count(*) AS cnt
  FROM v, range(12) r(i) GROUP BY 1, 2),
k AS (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id) AS rn FROM c)
SELECT make_timestamp(we * 1000000) AS window_end,
       '窗口结束时间：' || strftime(make_timestamp(we * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO' || rn || ': ' || chr(9) || '商品ID = ' || item_id || chr(9) || '热门度 = ' || cnt || chr(10), '' ORDER BY rn)
       || repeat('=', 34) || chr(10) || chr(10) AS report
FROM k WHERE rn <= 5 GROUP BY we
