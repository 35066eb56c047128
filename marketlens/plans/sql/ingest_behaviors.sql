-- Valid behaviour records, one per seq, with UTC event time and date.
SELECT DISTINCT seq, user_id, item_id, category_id, behavior, make_timestamp(ts * 1000000) AS event_time,
       DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER) AS event_date
FROM user_behavior
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
