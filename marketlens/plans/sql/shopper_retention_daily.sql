-- Shoppers of each first active business day that are active again, by days since.
WITH a AS (SELECT DISTINCT user_id, DATE '1970-01-01' + CAST((ts + 28800) // 86400 AS INTEGER) AS day
           FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM a),
s AS (SELECT cohort_day, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_since, count(*) AS shoppers, cohort_size,
       count(*) / any_value(cohort_size) AS retention
FROM c JOIN s USING (cohort_day) GROUP BY cohort_day, day, cohort_size
