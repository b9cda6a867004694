-- One-line summary of the chat classification.
WITH r AS (SELECT DISTINCT ON (invocation_id) * FROM invocations),
m AS (
    SELECT chute_id, count(*) AS rows,
           count(*) FILTER (WHERE function_name IN ('chat', 'chat_stream') AND input_tokens IS NOT NULL) AS chat_rows
    FROM r GROUP BY 1
)
SELECT count(*) AS models, count(*) FILTER (WHERE chat_rows = 0) AS non_chat,
       count(*) FILTER (WHERE chat_rows > 0) AS kept, CAST(sum(rows) AS BIGINT) AS total_rows,
       CAST(sum(chat_rows) AS BIGINT) AS chat_rows,
       coalesce(floor(sum(chat_rows) * 10000 / nullif(sum(rows), 0)) / 100.0, 0.0) AS chat_pct
FROM m
