-- One row per session: who, when, what, and where it began and ended.
WITH valid AS (
    SELECT DISTINCT ON (seq) *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY t, seq) AS i,
           row_number() OVER (PARTITION BY session_id ORDER BY t DESC, seq DESC) AS back
    FROM valid WHERE session_id IS NOT NULL
)
SELECT session_id, max(user_id) FILTER (i = 1) AS user_id, min(t) AS start_time, max(t) AS end_time,
       CAST(epoch(max(t)) - epoch(min(t)) AS BIGINT) AS duration_seconds, count(*) AS action_count, count(search_keyword) AS search_count,
       count(*) FILTER (click_category_id <> -1) AS click_count,
       count(*) FILTER (click_category_id = -1 AND order_category_ids IS NOT NULL) AS order_count,
       count(*) FILTER (click_category_id = -1 AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL) AS pay_count,
       max(page_id) FILTER (i = 1) AS entry_page, max(page_id) FILTER (back = 1) AS exit_page
FROM ranked GROUP BY 1
