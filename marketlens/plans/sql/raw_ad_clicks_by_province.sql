-- All clicks per province per 1-hour window sliding 5 seconds, ends as text.
SELECT strftime(make_timestamp((ts // 5 + 1 + i) * 5 * 1000000), '%Y/%m/%d-%H:%M:%S') AS window_end,
       province, count(*) AS cnt
FROM ad_clicks, range(720) r(i) GROUP BY 1, 2
