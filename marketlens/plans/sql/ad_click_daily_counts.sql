-- Clicks per user, ad and business day with the cap split.
SELECT user_id, ad_id, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) AS business_day, count(*) AS clicks, least(count(*), 100) AS passed,
       count(*) - least(count(*), 100) AS dropped, min(ts) AS first_ts, max(ts) AS last_ts
FROM ad_clicks GROUP BY 1, 2, 3
