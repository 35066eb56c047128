-- Distinct receipts with event time.
SELECT DISTINCT pay_id, pay_channel, make_timestamp(ts * 1000000) AS event_time FROM receipts
