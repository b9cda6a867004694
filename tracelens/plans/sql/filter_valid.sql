-- Rows with both ttft (NaN counts as null) and input_tokens.
SELECT * FROM invocations WHERE ttft IS NOT NULL AND NOT isnan(ttft) AND input_tokens IS NOT NULL
