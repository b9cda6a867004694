-- Rows per user (repeats kept; null and empty are users too) and whether it has 1000 or more.
SELECT user_id, count(*) AS requests, count(*) >= 1000 AS written FROM invocations GROUP BY 1
