-- Users active on two consecutive days and the mean of their highest ages.
WITH days AS (
    SELECT DISTINCT user_id, CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS day
    FROM user_activity
    WHERE regexp_full_match(day, '\d{4}-\d{2}-\d{2}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
),
active AS (SELECT DISTINCT a.user_id FROM days a JOIN days b ON a.user_id = b.user_id AND b.day = a.day + 1),
maxes AS (
    SELECT user_id, max(age) AS max_age FROM user_activity
    WHERE age IS NOT NULL AND user_id IN (SELECT user_id FROM active) GROUP BY user_id
)
SELECT CAST(count(*) AS BIGINT) AS user_count, avg(max_age)::DOUBLE AS avg_age FROM maxes
