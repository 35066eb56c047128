-- Three most viewed items per category and business day (UTC+8).
WITH v AS (
  SELECT DISTINCT seq, item_id, category_id, ts FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL AND category_id IS NOT NULL),
c AS (
  SELECT DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) AS business_day,
         category_id, item_id, count(*) AS views
  FROM v GROUP BY 1, 2, 3),
r AS (
  SELECT *, row_number() OVER (PARTITION BY business_day, category_id ORDER BY views DESC, item_id) AS rn
  FROM c)
SELECT business_day, category_id, CAST(rn AS INTEGER) AS rank, item_id, views FROM r WHERE rn <= 3
