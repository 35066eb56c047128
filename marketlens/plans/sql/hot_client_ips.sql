-- Top five client addresses per 10-minute window sliding 1 minute.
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
c AS (SELECT ip, (t // 60 + 1 + i) * 60 AS we, count(*) AS cnt FROM r, range(10) x(i) GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, ip) AS rn FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, CAST(rn AS INTEGER) AS rank, ip, cnt FROM k WHERE rn <= 5
