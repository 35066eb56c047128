-- Payments of orders never created.
SELECT seq, order_id, pay_id, ts FROM order_events p
WHERE event_type = 'pay' AND NOT EXISTS (SELECT 1 FROM order_events c WHERE c.event_type = 'create' AND c.order_id = p.order_id)
