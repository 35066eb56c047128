-- Payments and receipts matched by payment id.
WITH p AS (SELECT pay_id, min(ts) AS pay_ts FROM order_events
           WHERE event_type = 'pay' AND pay_id IS NOT NULL AND pay_id <> '' GROUP BY pay_id),
r AS (SELECT pay_id, min(ts) AS receipt_ts, arg_min(pay_channel, (ts, pay_channel)) AS pay_channel
      FROM (SELECT DISTINCT * FROM receipts) GROUP BY pay_id)
SELECT coalesce(p.pay_id, r.pay_id) AS pay_id,
       CASE WHEN p.pay_id IS NOT NULL AND r.pay_id IS NOT NULL THEN 'matched'
            WHEN p.pay_id IS NOT NULL THEN 'no_receipt' ELSE 'unknown_receipt' END AS status,
       pay_ts, receipt_ts, pay_channel, receipt_ts - pay_ts AS delay_seconds
FROM p FULL OUTER JOIN r ON p.pay_id = r.pay_id
