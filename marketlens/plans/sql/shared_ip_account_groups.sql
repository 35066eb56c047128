-- Components of accounts linked through shared addresses (transitive closure).
WITH RECURSIVE e AS (SELECT DISTINCT user_id, ip FROM login_events WHERE ip IS NOT NULL),
uu AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM e a JOIN e b USING (ip)),
reach(u, v) AS (SELECT u, v FROM uu UNION SELECT reach.u, uu.v FROM reach JOIN uu ON reach.v = uu.u),
g AS (SELECT u, min(v) AS group_id FROM reach GROUP BY u)
SELECT u AS user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
