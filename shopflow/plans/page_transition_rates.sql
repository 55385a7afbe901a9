-- Share of each page's views directly followed by each other page.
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
),
views AS (SELECT page_id, count(*) AS views FROM valid GROUP BY page_id),
pairs AS (SELECT from_page, to_page, count(*) AS transitions FROM steps WHERE to_page IS NOT NULL GROUP BY 1, 2)
SELECT p.from_page, p.to_page, CAST(p.transitions AS BIGINT) AS transitions,
       CAST(v.views AS BIGINT) AS views, p.transitions / v.views AS rate
FROM pairs p JOIN views v ON v.page_id = p.from_page
