-- Requests and clients per method and UTC hour, plus a row counting invalid lines.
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
r AS (SELECT seq, f[1] AS ip, f[2] AS user_id, t, f[6] AS method, f[7] AS url FROM q WHERE t IS NOT NULL)
SELECT make_timestamp((t // 3600) * 3600 * 1000000) AS hour_start, method, count(*) AS requests,
       count(DISTINCT ip) AS clients
FROM r GROUP BY 1, 2
UNION ALL
SELECT NULL, NULL, count(*), 0 FROM q WHERE t IS NULL HAVING count(*) > 0
