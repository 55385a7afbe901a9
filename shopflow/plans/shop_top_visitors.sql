-- Each shop's three most frequent visitors.
WITH visits AS (SELECT * FROM shop_visit WHERE user_id IS NOT NULL AND shop IS NOT NULL AND shop <> ''),
counts AS (SELECT shop, user_id, count(*) AS visit_count FROM visits GROUP BY shop, user_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY shop ORDER BY visit_count DESC, user_id) AS rank FROM counts)
SELECT shop, user_id, CAST(visit_count AS BIGINT) AS visit_count, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 3
