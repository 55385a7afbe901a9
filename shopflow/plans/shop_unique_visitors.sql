-- Distinct visitors per shop.
WITH visits AS (SELECT * FROM shop_visit WHERE user_id IS NOT NULL AND shop IS NOT NULL AND shop <> '')
SELECT shop, CAST(count(DISTINCT user_id) AS BIGINT) AS visitor_count FROM visits GROUP BY shop
