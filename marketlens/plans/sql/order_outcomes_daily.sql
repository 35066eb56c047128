-- Outcomes of creations per business day of creation.
WITH e AS (SELECT * FROM order_events),
c AS (SELECT * FROM e WHERE event_type = 'create'),
m AS (
  SELECT c.order_id, c.seq AS create_seq, c.ts AS create_ts,
         (SELECT arg_min(p.seq, (p.ts, p.seq)) FROM e p WHERE p.order_id = c.order_id AND p.event_type = 'pay'
            AND (p.ts > c.ts OR (p.ts = c.ts AND p.seq > c.seq))) AS pay_seq,
         (SELECT bool_or(true) FROM e x WHERE x.order_id = c.order_id AND x.event_type = 'cancel'
            AND (x.ts > c.ts OR (x.ts = c.ts AND x.seq > c.seq))) AS cancelled
  FROM c),
mp AS (SELECT m.*, p.ts AS pay_ts, p.pay_id, coalesce(p.ts - m.create_ts < 900, false) AS paid
       FROM m LEFT JOIN e p ON p.seq = m.pay_seq)
SELECT DATE '1970-01-01' + CAST((create_ts + 28800) // 86400 AS INTEGER) AS business_day, count(*) AS creates,
       count(*) FILTER (WHERE paid) AS paid, count(*) FILTER (WHERE pay_seq IS NOT NULL AND NOT paid) AS paid_late,
       count(*) FILTER (WHERE pay_seq IS NULL) AS unpaid, count(*) FILTER (WHERE cancelled) AS cancelled
FROM mp GROUP BY 1
