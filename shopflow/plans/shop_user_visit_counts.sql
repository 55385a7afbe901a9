-- Visits per shop and user.
WITH visits AS (SELECT * FROM shop_visit WHERE user_id IS NOT NULL AND shop IS NOT NULL AND shop <> '')
SELECT shop, user_id, CAST(count(*) AS BIGINT) AS visit_count FROM visits GROUP BY shop, user_id
