-- Each gap with the next gap: per model, and within one (model, user).
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
m AS (
    SELECT chute_id, invocation_id, started_at,
           greatest((epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6, 0.001) AS iat,
           row_number() OVER w AS rn
    FROM r WINDOW w AS (PARTITION BY chute_id ORDER BY started_at, invocation_id)
),
u AS (
    SELECT chute_id, user_id, invocation_id, started_at,
           greatest((epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6, 0.001) AS iat,
           row_number() OVER w AS rn
    FROM r WHERE user_id <> ''
    WINDOW w AS (PARTITION BY chute_id, user_id ORDER BY started_at, invocation_id)
),
mp AS (
    SELECT 'model' AS mode, chute_id, invocation_id, iat AS current_iat,
           lead(iat) OVER (PARTITION BY chute_id ORDER BY started_at, invocation_id) AS next_iat
    FROM m WHERE rn > 1
),
up AS (
    SELECT 'user' AS mode, chute_id, invocation_id, iat AS current_iat,
           lead(iat) OVER (PARTITION BY chute_id, user_id ORDER BY started_at, invocation_id) AS next_iat
    FROM u WHERE rn > 1
)
SELECT * FROM mp WHERE next_iat IS NOT NULL
UNION ALL
SELECT * FROM up WHERE next_iat IS NOT NULL
