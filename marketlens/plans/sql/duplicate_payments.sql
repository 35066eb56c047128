-- Orders with two or more payment rows.
SELECT order_id, count(*) AS payments, list_sort(list(DISTINCT pay_id) FILTER (WHERE pay_id IS NOT NULL)) AS pay_ids,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM order_events WHERE event_type = 'pay' GROUP BY order_id HAVING count(*) >= 2
