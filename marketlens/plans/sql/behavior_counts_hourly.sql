-- Records and distinct shoppers per raw behaviour value and UTC hour.
WITH v AS (SELECT DISTINCT seq, user_id, behavior, ts FROM user_behavior WHERE ts IS NOT NULL)
SELECT make_timestamp((ts // 3600) * 3600 * 1000000) AS hour_start, behavior,
       count(*) AS records, count(DISTINCT user_id) AS shoppers
FROM v GROUP BY 1, 2
