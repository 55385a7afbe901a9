-- Each user's highest recorded age.
SELECT user_id, max(age) AS max_age FROM user_activity WHERE age IS NOT NULL GROUP BY user_id
