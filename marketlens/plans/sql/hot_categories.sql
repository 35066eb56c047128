-- Top five categories by views per 1-hour window sliding 5 minutes.
WITH v AS (
  SELECT DISTINCT seq, category_id, ts FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL AND category_id IS NOT NULL),
c AS (
  SELECT category_id, (ts // 300 + 1 + i) * 300 AS we, count(*) AS cnt
  FROM v, range(12) r(i) GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, category_id) AS rn FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, CAST(rn AS INTEGER) AS rank, category_id, cnt
FROM r WHERE rn <= 5
