-- Directly consecutive page pairs within sessions, over all valid actions.
WITH valid AS (
    SELECT DISTINCT ON (seq) *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
steps AS (
    SELECT page_id AS from_page,
           lead(page_id) OVER (PARTITION BY session_id ORDER BY t, seq) AS to_page
    FROM valid
)
SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS transitions
FROM steps WHERE to_page IS NOT NULL GROUP BY 1, 2
