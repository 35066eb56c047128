-- Addresses used by two or more accounts per UTC day.
SELECT DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER) AS day, ip, count(DISTINCT user_id) AS accounts,
       count(*) AS attempts, count(*) FILTER (WHERE event_type = 'fail') AS failures
FROM login_events WHERE ip IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 2
