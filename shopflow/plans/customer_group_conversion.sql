-- Customers, visitors and buyers per ten years of age and gender.
WITH valid AS (
    SELECT DISTINCT ON (seq) *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
groups AS (
    SELECT user_id, CAST(floor(age / 10) * 10 AS INT) AS age_from,
           CASE lower(trim(coalesce(gender, ''), ' ')) WHEN 'm' THEN 'male' WHEN 'male' THEN 'male' WHEN 'f' THEN 'female'
                WHEN 'female' THEN 'female' WHEN '' THEN 'unknown' ELSE 'other' END AS gender
    FROM user_info
),
active AS (
    SELECT user_id, bool_or(click_category_id = -1 AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL) AS paid
    FROM valid GROUP BY 1
)
SELECT age_from, gender, count(*) AS customer_count, count(paid) AS visitor_count, count(*) FILTER (paid) AS buyer_count,
       CASE WHEN count(paid) > 0 THEN count(*) FILTER (paid) / count(paid) END AS buyer_rate
FROM groups LEFT JOIN active USING (user_id) GROUP BY 1, 2
