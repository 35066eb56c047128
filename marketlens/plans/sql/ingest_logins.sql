-- Typed login attempts with an exact outcome.
SELECT seq, user_id, ip, event_type, make_timestamp(ts * 1000000) AS event_time
FROM login_events WHERE event_type IN ('success', 'fail')
