-- Distinct models of each non-empty user.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations)
SELECT user_id, count(DISTINCT chute_id) AS models FROM r WHERE user_id <> '' GROUP BY 1
