-- Each visitor's steps from one page to the next within half an hour.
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
s AS (SELECT url AS from_url, t, lead(url) OVER w AS to_url, lead(t) OVER w AS next_t
      FROM r WHERE method = 'GET' WINDOW w AS (PARTITION BY ip ORDER BY t, seq)),
n AS (SELECT from_url, to_url, count(*) AS cnt FROM s WHERE next_t - t < 1800 GROUP BY ALL)
SELECT from_url, to_url, cnt, cnt / sum(cnt) OVER (PARTITION BY from_url) AS share FROM n
