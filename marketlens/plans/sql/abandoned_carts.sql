-- Cart adds without a purchase of the item by the shopper later, but less than a day later.
WITH b AS (SELECT DISTINCT seq, user_id, item_id, category_id, behavior, ts FROM user_behavior
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL)
SELECT seq, user_id, item_id, category_id, ts AS cart_time FROM b c
WHERE behavior = 'cart' AND NOT EXISTS (
  SELECT 1 FROM b p WHERE p.behavior = 'buy' AND p.user_id = c.user_id AND p.item_id = c.item_id
                      AND (p.ts, p.seq) > (c.ts, c.seq) AND p.ts < c.ts + 86400)
