-- Dropped clicks and blacklisted pairs per business day and province.
WITH n AS (
  SELECT *, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) AS business_day,
         row_number() OVER (PARTITION BY user_id, ad_id, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) ORDER BY seq) AS click_no
  FROM ad_clicks)
SELECT business_day, province, count(DISTINCT (user_id, ad_id)) AS blacklisted_pairs, count(*) AS dropped_clicks
FROM n WHERE click_no > 100 GROUP BY 1, 2
