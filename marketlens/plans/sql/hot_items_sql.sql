-- The hot-items ranking with the rank named row_num.
WITH v AS (
  SELECT DISTINCT seq, item_id, ts FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL),
c AS (
  SELECT item_id, (ts // 300 + 1 + i) * 300 AS we, count(*) AS cnt
  FROM v, range(12) r(i) GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id) AS rn FROM c)
SELECT item_id, make_timestamp(we * 1000000) AS window_end, cnt, CAST(rn AS BIGINT) AS row_num
FROM r WHERE rn <= 5
