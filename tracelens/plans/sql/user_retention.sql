WITH seen AS (
    SELECT user_id, MIN(started_at)::DATE AS first_date, MAX(started_at)::DATE AS last_date
    FROM invocations WHERE user_id <> '' GROUP BY user_id
),
stays AS (SELECT last_date - first_date AS days, (SELECT MAX(last_date) FROM seen) - last_date >= 7 AS lost FROM seen),
every AS (SELECT UNNEST(RANGE(MAX(days) + 1)) AS days FROM stays),
counted AS (
    SELECT e.days, (SELECT COUNT(*) FROM stays s WHERE s.days >= e.days) AS at_risk,
        (SELECT COUNT(*) FROM stays s WHERE s.days = e.days AND lost) AS lost,
        (SELECT COUNT(*) FROM stays s WHERE s.days = e.days AND NOT lost) AS cut_off
    FROM every e
)
SELECT days::INT AS days, at_risk, lost, cut_off, PRODUCT(1 - lost / at_risk) OVER (ORDER BY days) AS retained
FROM counted
