-- Conversion along the flow 1..7 over valid actions of 2025-03-01 to 2025-03-31.
WITH valid AS (
    SELECT DISTINCT ON (seq) *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
in_range AS (SELECT * FROM valid WHERE CAST(t AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'),
steps AS (
    SELECT page_id AS from_page,
           lead(page_id) OVER (PARTITION BY session_id ORDER BY t, seq) AS to_page
    FROM in_range
),
views AS (SELECT page_id, count(*) AS views FROM in_range GROUP BY page_id),
flow AS (SELECT unnest([1, 2, 3, 4, 5, 6]) AS from_page, unnest([2, 3, 4, 5, 6, 7]) AS to_page),
pairs AS (
    SELECT s.from_page, s.to_page, count(*) AS transitions
    FROM steps s JOIN flow f ON s.from_page = f.from_page AND s.to_page = f.to_page
    GROUP BY 1, 2
)
SELECT p.from_page, p.to_page, CAST(p.transitions AS BIGINT) AS transitions,
       CAST(v.views AS BIGINT) AS views, p.transitions / v.views AS rate
FROM pairs p JOIN views v ON v.page_id = p.from_page
