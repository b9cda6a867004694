-- Pairs of models that a user calls one after the other.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
s AS (
    SELECT user_id, chute_id, lead(chute_id) OVER (PARTITION BY user_id ORDER BY started_at, invocation_id) AS next_chute_id
    FROM r WHERE user_id <> ''
)
SELECT chute_id, next_chute_id, count(*) AS transitions, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY chute_id) AS share
FROM s WHERE next_chute_id IS NOT NULL GROUP BY 1, 2
