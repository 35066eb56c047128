-- Typed order events with known types; payments need an id.
SELECT seq, order_id, event_type, pay_id, make_timestamp(ts * 1000000) AS event_time
FROM order_events
WHERE event_type IN ('create', 'pay', 'cancel') AND NOT (event_type = 'pay' AND coalesce(pay_id, '') = '')
