-- The three most clicked products per area.
WITH valid AS (
    SELECT DISTINCT ON (seq) *
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), counts AS (
    SELECT area, click_product_id AS product_id, CAST(count(*) AS BIGINT) AS click_count
    FROM valid JOIN city_info USING (city_id) WHERE click_product_id <> -1 GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS INTEGER) AS rank FROM counts
)
SELECT area, product_id, product_name, click_count, rank
FROM ranked LEFT JOIN product_info USING (product_id) WHERE rank <= 3
