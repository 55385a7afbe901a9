-- Users and the mean of their highest ages, rounded down.
WITH maxes AS (SELECT user_id, max(age) AS max_age FROM user_activity WHERE age IS NOT NULL GROUP BY user_id)
SELECT CAST(count(*) AS BIGINT) AS user_count,
       CASE WHEN count(*) > 0 THEN CAST(floor(sum(max_age) / count(*)) AS DOUBLE) END AS avg_age
FROM maxes
