-- Events and users per business day, channel and behaviour.
SELECT DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS business_day, channel, behavior, count(*) AS events, count(DISTINCT user_id) AS users
FROM marketing_events GROUP BY 1, 2, 3
