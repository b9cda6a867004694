-- Chat or non-chat per model, non-chat models labelled by their most frequent endpoint.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
f AS (
    SELECT chute_id, function_name, count(*) AS n,
           count(*) FILTER (WHERE function_name IN ('chat', 'chat_stream') AND input_tokens IS NOT NULL) AS chat
    FROM r GROUP BY 1, 2
),
m AS (
    SELECT chute_id, sum(n) AS rows, sum(chat) AS chat_rows,
           arg_min(function_name, (-n, function_name)) FILTER (WHERE function_name <> '') AS top
    FROM f GROUP BY 1
)
SELECT chute_id, CAST(rows AS BIGINT) AS rows, CAST(chat_rows AS BIGINT) AS chat_rows, chat_rows > 0 AS is_chat,
       CASE WHEN chat_rows > 0 THEN 'chat' ELSE top END AS label
FROM m
