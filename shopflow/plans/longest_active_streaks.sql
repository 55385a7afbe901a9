-- Each user's longest run of consecutive active days.
WITH days AS (
    SELECT DISTINCT user_id, CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS d FROM user_activity
    WHERE regexp_full_match(day, '\d{4}-\d{2}-\d{2}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
),
begins AS (
    SELECT a.user_id, a.d AS first_day FROM days a
    WHERE NOT EXISTS (SELECT 1 FROM days b WHERE b.user_id IS NOT DISTINCT FROM a.user_id AND b.d = a.d - 1)
),
ends AS (
    SELECT a.user_id, a.d AS last_day FROM days a
    WHERE NOT EXISTS (SELECT 1 FROM days b WHERE b.user_id IS NOT DISTINCT FROM a.user_id AND b.d = a.d + 1)
),
runs AS (
    SELECT b.user_id, first_day, min(last_day) AS last_day
    FROM begins b JOIN ends e ON b.user_id = e.user_id AND last_day >= first_day GROUP BY 1, 2
)
SELECT user_id, CAST(last_day - first_day + 1 AS INT) AS streak_days, first_day, last_day
FROM runs QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_day - first_day DESC, first_day) = 1
