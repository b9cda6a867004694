-- Requests of each non-empty user.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations)
SELECT user_id, count(*) AS requests FROM r WHERE user_id <> '' GROUP BY 1
