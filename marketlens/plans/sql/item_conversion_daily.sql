-- Views, carts, favourites and purchases per item and business day.
WITH v AS (
  SELECT DISTINCT seq, item_id, behavior, ts FROM user_behavior
  WHERE item_id IS NOT NULL AND ts IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy'))
SELECT item_id, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) AS business_day,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv') END AS buy_rate
FROM v GROUP BY 1, 2
