-- Funnel of distinct users per first channel.
WITH e AS (SELECT * FROM marketing_events
           WHERE behavior IN ('view', 'download', 'install', 'uninstall') AND channel IS NOT NULL),
u AS (SELECT user_id, arg_min(channel, (ts, seq)) AS channel,
             bool_or(behavior = 'view') AS v, bool_or(behavior = 'download') AS d,
             bool_or(behavior = 'install') AS i, bool_or(behavior = 'uninstall') AS x
      FROM e GROUP BY user_id)
SELECT channel, count(*) FILTER (WHERE v) AS viewers, count(*) FILTER (WHERE d) AS downloaders,
       count(*) FILTER (WHERE i) AS installers, count(*) FILTER (WHERE x) AS uninstallers,
       CASE WHEN count(*) FILTER (WHERE v) > 0
            THEN count(*) FILTER (WHERE i) / count(*) FILTER (WHERE v) END AS install_rate
FROM u GROUP BY channel
