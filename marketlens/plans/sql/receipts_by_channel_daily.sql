-- Distinct receipts and payment ids per business day and channel.
SELECT DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) AS business_day, pay_channel, count(*) AS receipts, count(DISTINCT pay_id) AS pay_ids
FROM (SELECT DISTINCT * FROM receipts) GROUP BY 1, 2
