-- Valid lines behind a 60-second watermark over arrival order, with missed windows.
WITH p AS (SELECT seq, line, string_split(line, ' ') AS f FROM access_log),
q AS (
  SELECT seq, f,
         CASE WHEN len(f) >= 7
                   AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND regexp_full_match(f[5], '[+-][0-9]{4}')
              THEN CAST(epoch(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) AS BIGINT)
                   - (CASE WHEN f[5][1] = '-' THEN -1 ELSE 1 END)
                     * (CAST(f[5][2:3] AS BIGINT) * 3600 + CAST(f[5][4:5] AS BIGINT) * 60)
         END AS t
  FROM p),
r AS (SELECT seq, f[1] AS ip, f[2] AS user_id, t, f[6] AS method, f[7] AS url FROM q WHERE t IS NOT NULL),
w AS (SELECT seq, t, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60 AS wm FROM r),
m AS (SELECT seq, t, wm, greatest(least((t + 600) // 5, wm // 5) - ((t + 1 + 4) // 5) + 1, 0) AS missed
      FROM w WHERE wm IS NOT NULL)
SELECT seq, make_timestamp(t * 1000000) AS event_time, make_timestamp(wm * 1000000) AS watermark,
       CAST(missed AS INTEGER) AS windows_missed, missed = 120 AS fully_lost
FROM m WHERE missed >= 1
