-- Typed marketing events.
SELECT seq, user_id, behavior, channel, make_timestamp(ts * 1000) AS event_time
FROM marketing_events
WHERE behavior IN ('view', 'download', 'install', 'uninstall') AND channel IS NOT NULL
