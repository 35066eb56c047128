-- Clicks numbered 1 to 100 per user, ad and business day in arrival order.
WITH n AS (
  SELECT *, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) AS business_day,
         row_number() OVER (PARTITION BY user_id, ad_id, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) ORDER BY seq) AS click_no
  FROM ad_clicks)
SELECT seq, user_id, ad_id, province, city, ts, business_day, click_no FROM n WHERE click_no <= 100
