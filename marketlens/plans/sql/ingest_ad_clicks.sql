-- Typed clicks with a province.
SELECT seq, user_id, ad_id, province, city, make_timestamp(ts * 1000000) AS event_time, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) AS business_day
FROM ad_clicks WHERE province IS NOT NULL
