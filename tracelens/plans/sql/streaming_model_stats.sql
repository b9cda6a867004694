-- Final per-model totals of the streamed trace: distinct requests, token sums and distinct users.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations)
SELECT chute_id, count(*) AS requests,
       CAST(coalesce(sum(input_tokens), 0) AS BIGINT) AS input_tokens,
       CAST(coalesce(sum(output_tokens), 0) AS BIGINT) AS output_tokens,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users
FROM r GROUP BY 1
