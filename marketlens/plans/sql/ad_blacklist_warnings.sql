-- The 101st click per user, ad and business day.
WITH n AS (
  SELECT *, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) AS business_day,
         row_number() OVER (PARTITION BY user_id, ad_id, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) ORDER BY seq) AS click_no
  FROM ad_clicks)
SELECT user_id, ad_id, business_day, seq, 'Click ad over 100 times today.' AS msg FROM n WHERE click_no = 101
