-- Accounts with failures from three or more addresses per UTC day.
SELECT DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER) AS day, user_id,
       count(*) FILTER (WHERE event_type = 'fail') AS failures,
       count(DISTINCT ip) FILTER (WHERE event_type = 'fail') AS ips,
       count(*) FILTER (WHERE event_type = 'success') AS successes
FROM login_events WHERE ip IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT ip) FILTER (WHERE event_type = 'fail') >= 3
