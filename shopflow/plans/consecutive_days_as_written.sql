-- Successive active days whose day of month rises by one.
WITH days AS (
    SELECT DISTINCT user_id, CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS day
    FROM user_activity
    WHERE regexp_full_match(day, '\d{4}-\d{2}-\d{2}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
),
nexts AS (SELECT user_id, day, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS next_day FROM days)
SELECT user_id, day, next_day FROM nexts WHERE day(next_day) - day(day) = 1
