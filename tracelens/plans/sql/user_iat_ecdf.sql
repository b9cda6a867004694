-- For each user with at least 2 gaps, the ECDF of its unfloored gaps across all models.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
g AS (
    SELECT user_id, (epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6 AS iat
    FROM r WHERE user_id <> '' WINDOW w AS (PARTITION BY user_id ORDER BY started_at, invocation_id)
),
k AS (SELECT user_id FROM g WHERE iat IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
c AS (SELECT user_id, iat, count(*) AS n FROM g JOIN k USING (user_id) WHERE iat IS NOT NULL GROUP BY 1, 2)
SELECT user_id, iat, n,
       sum(n) OVER (PARTITION BY user_id ORDER BY iat) / sum(n) OVER (PARTITION BY user_id) AS cdf
FROM c
