-- For users of at least 8 models, every request to up to 240 sampled models, numbered by first access.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
u AS (SELECT * FROM r WHERE user_id <> ''),
uu AS (SELECT user_id, count(*) AS user_requests FROM u GROUP BY 1 HAVING count(DISTINCT chute_id) >= 8),
um AS (SELECT user_id, chute_id, min(started_at) AS first_at FROM u JOIN uu USING (user_id) GROUP BY 1, 2),
s AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY md5('42:' || chute_id)) AS pick FROM um),
k AS (SELECT user_id, chute_id,
             CAST(row_number() OVER (PARTITION BY user_id ORDER BY first_at, chute_id) - 1 AS INTEGER) AS model_idx
      FROM s WHERE pick <= 240)
SELECT u.user_id, u.invocation_id, u.chute_id, u.started_at, k.model_idx, uu.user_requests
FROM u JOIN k USING (user_id, chute_id) JOIN uu USING (user_id)
