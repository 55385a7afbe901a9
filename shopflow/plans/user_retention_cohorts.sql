-- Users still active some days after their first active day, per first day.
WITH days AS (
    SELECT DISTINCT user_id, CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS day
    FROM user_activity
    WHERE regexp_full_match(day, '\d{4}-\d{2}-\d{2}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
), firsts AS (
    SELECT user_id, min(day) AS cohort_day FROM days GROUP BY user_id
), sizes AS (
    SELECT cohort_day, CAST(count(*) AS BIGINT) AS cohort_size FROM firsts GROUP BY cohort_day
)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, cohort_size,
       CAST(count(*) AS BIGINT) AS active_users, count(*) / cohort_size AS retention
FROM days JOIN firsts USING (user_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_size
