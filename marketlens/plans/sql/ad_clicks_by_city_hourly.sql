-- Clicks and users per province, city and UTC+8 hour.
SELECT make_timestamp(((ts + 28800) // 3600) * 3600 * 1000000) AS local_hour, province, city,
       count(*) AS clicks, count(DISTINCT user_id) AS users
FROM ad_clicks GROUP BY 1, 2, 3
