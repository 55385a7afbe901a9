-- Click actions per (category, session) over all valid actions.
WITH valid AS (
    SELECT DISTINCT ON (seq) *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT click_category_id AS category_id, session_id, CAST(count(*) AS BIGINT) AS click_count
FROM valid WHERE click_category_id <> -1
GROUP BY 1, 2
