-- Users and the mean of their highest recorded ages.
WITH maxes AS (SELECT user_id, max(age) AS max_age FROM user_activity WHERE age IS NOT NULL GROUP BY user_id)
SELECT CAST(count(*) AS BIGINT) AS user_count, avg(max_age)::DOUBLE AS avg_age FROM maxes
