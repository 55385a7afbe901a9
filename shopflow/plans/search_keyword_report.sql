-- Searches per keyword, their users, and how many the next action of the session follows with a click.
WITH valid AS (
    SELECT DISTINCT ON (seq) *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
steps AS (
    SELECT *, lead(click_category_id) OVER (PARTITION BY session_id ORDER BY t, seq) AS next_click FROM valid
),
searches AS (
    SELECT trim(lower(search_keyword), ' ') AS keyword, user_id,
           session_id IS NOT NULL AND coalesce(next_click, -1) <> -1 AS followed
    FROM steps WHERE search_keyword IS NOT NULL
)
SELECT keyword, count(*) AS search_count, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (followed) AS followed_count, count(*) FILTER (followed) / count(*) AS follow_rate
FROM searches WHERE keyword <> '' GROUP BY 1
