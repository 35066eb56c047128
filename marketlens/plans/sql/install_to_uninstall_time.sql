-- Minutes from the first install to the first later uninstall, per install channel.
WITH e AS (SELECT * FROM marketing_events WHERE behavior IN ('install', 'uninstall') AND channel IS NOT NULL),
i AS (SELECT user_id, arg_min(ts, (ts, seq)) AS its, arg_min(seq, (ts, seq)) AS iseq,
             arg_min(channel, (ts, seq)) AS channel
      FROM e WHERE behavior = 'install' GROUP BY user_id),
p AS (SELECT i.user_id, i.channel, min(e.ts) - i.its AS ms
      FROM i JOIN e ON e.user_id = i.user_id AND e.behavior = 'uninstall'
                   AND (e.ts > i.its OR (e.ts = i.its AND e.seq > i.iseq))
      GROUP BY i.user_id, i.channel, i.its)
SELECT channel, count(*) AS pairs, min(ms) / 60000.0 AS min_minutes, max(ms) / 60000.0 AS max_minutes,
       avg(ms / 60000.0) AS mean_minutes
FROM p GROUP BY channel
