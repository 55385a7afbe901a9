-- Daily users, sessions and actions per area, with totals over areas, days and both.
WITH valid AS (
    SELECT DISTINCT ON (seq) *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
typed AS (
    SELECT CAST(t AS DATE) AS day, area, user_id, session_id, click_category_id <> -1 AS click,
           click_category_id = -1 AND order_category_ids IS NOT NULL AS ordered,
           click_category_id = -1 AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL AS paid
    FROM valid LEFT JOIN city_info USING (city_id)
),
spread AS (
    SELECT * FROM typed WHERE area IS NOT NULL
    UNION ALL SELECT * REPLACE (NULL AS area) FROM typed
    UNION ALL SELECT * REPLACE (NULL AS day) FROM typed WHERE area IS NOT NULL
    UNION ALL SELECT * REPLACE (NULL AS day, NULL AS area) FROM typed
)
SELECT day, area, count(DISTINCT user_id) AS user_count, count(DISTINCT session_id) AS session_count, count(*) AS view_count,
       count(*) FILTER (click) AS click_count, count(*) FILTER (ordered) AS order_count, count(*) FILTER (paid) AS pay_count
FROM spread GROUP BY 1, 2
