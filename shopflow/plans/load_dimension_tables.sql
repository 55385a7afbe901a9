-- Rows and distinct keys of each dimension table.
SELECT 'user_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_keys FROM user_info
UNION ALL
SELECT 'product_info', count(*), count(DISTINCT product_id) FROM product_info
UNION ALL
SELECT 'city_info', count(*), count(DISTINCT city_id) FROM city_info
