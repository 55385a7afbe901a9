-- For each product, the ten products most often clicked in the same sessions.
WITH valid AS (
    SELECT DISTINCT ON (seq) *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
held AS (
    SELECT DISTINCT session_id, click_product_id AS p FROM valid WHERE click_product_id <> -1 AND session_id IS NOT NULL
),
pairs AS (
    SELECT a.p AS product_id, b.p AS related_product_id, count(*) AS session_count
    FROM held a JOIN held b ON a.session_id = b.session_id AND a.p <> b.p
    GROUP BY 1, 2
)
SELECT product_id, related_product_id, session_count,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY session_count DESC, related_product_id) AS INT) AS rank
FROM pairs QUALIFY rank <= 10
