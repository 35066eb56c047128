-- Passed clicks per province per 1-hour window sliding 5 seconds.
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) ORDER BY seq) AS click_no FROM ad_clicks)
SELECT make_timestamp((ts // 5 + 1 + i) * 5 * 1000000) AS window_end, province, count(*) AS cnt
FROM n, range(720) r(i) WHERE click_no <= 100 GROUP BY 1, 2
