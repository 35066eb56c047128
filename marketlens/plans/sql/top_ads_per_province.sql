-- Three most clicked ads per province per 1-hour window sliding 5 minutes, after the cap.
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) ORDER BY seq) AS click_no FROM ad_clicks),
c AS (
  SELECT (ts // 300 + 1 + i) * 300 AS we, province, ad_id, count(*) AS cnt
  FROM n, range(12) r(i) WHERE click_no <= 100 AND province IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY we, province ORDER BY cnt DESC, ad_id) AS rn FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, province, CAST(rn AS INTEGER) AS rank, ad_id, cnt
FROM k WHERE rn <= 3
