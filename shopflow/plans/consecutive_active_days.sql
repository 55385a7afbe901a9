-- Every (user, day) whose next calendar day is also active.
WITH days AS (
    SELECT DISTINCT user_id, CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS day
    FROM user_activity
    WHERE regexp_full_match(day, '\d{4}-\d{2}-\d{2}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
)
SELECT a.user_id, a.day, b.day AS next_day
FROM days a JOIN days b ON a.user_id = b.user_id AND b.day = a.day + 1
