-- Attempts, failures and failing accounts per address and UTC hour.
SELECT ip, make_timestamp((ts // 3600) * 3600 * 1000000) AS hour_start, count(*) AS attempts,
       count(*) FILTER (WHERE event_type = 'fail') AS failures,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'fail') AS accounts
FROM login_events WHERE ip IS NOT NULL GROUP BY 1, 2 HAVING count(*) FILTER (WHERE event_type = 'fail') > 0
