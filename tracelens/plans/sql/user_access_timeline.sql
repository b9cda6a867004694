-- For models with at least 20 users, every request of up to 240 sampled users, numbered by first access.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
u AS (SELECT * FROM r WHERE user_id <> ''),
mu AS (SELECT chute_id, count(*) AS model_requests FROM r GROUP BY 1 HAVING count(DISTINCT nullif(user_id, '')) >= 20),
us AS (SELECT chute_id, user_id, min(started_at) AS first_at FROM u JOIN mu USING (chute_id) GROUP BY 1, 2),
s AS (SELECT *, row_number() OVER (PARTITION BY chute_id ORDER BY md5('42:' || user_id)) AS pick FROM us),
k AS (SELECT chute_id, user_id,
             CAST(row_number() OVER (PARTITION BY chute_id ORDER BY first_at, user_id) - 1 AS INTEGER) AS user_idx
      FROM s WHERE pick <= 240)
SELECT u.chute_id, u.invocation_id, u.user_id, u.started_at, k.user_idx, mu.model_requests
FROM u JOIN k USING (chute_id, user_id) JOIN mu USING (chute_id)
