-- Events other than exact uninstalls per channel and behaviour, per day-long window sliding 5 s.
-- Each event joins only the window ends it belongs to.
WITH e AS (SELECT channel, behavior, ts FROM marketing_events WHERE behavior IS DISTINCT FROM 'uninstall')
SELECT make_timestamp((we - 86400000) * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       channel, behavior, count(*) AS cnt
FROM (SELECT channel, behavior, (ts // 5000 + 1 + i) * 5000 AS we FROM e, range(17280) r(i))
GROUP BY we, channel, behavior
