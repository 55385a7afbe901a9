-- Clicks, orders and payments per category over all valid actions.
WITH valid AS (
    SELECT DISTINCT ON (seq) *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
kinds AS (
    SELECT CASE WHEN click_category_id <> -1 THEN 'click'
                WHEN order_category_ids IS NOT NULL THEN 'order'
                WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'none' END AS kind, CASE WHEN click_category_id <> -1 THEN [click_category_id]
                WHEN order_category_ids IS NOT NULL THEN list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda x: trim(x)), lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL AND regexp_full_match(x, '[+-]?[0-9]+')), lambda x: x::BIGINT)
                WHEN pay_category_ids IS NOT NULL THEN list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: trim(x)), lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL AND regexp_full_match(x, '[+-]?[0-9]+')), lambda x: x::BIGINT) END AS category_ids
    FROM valid 
),
events AS (SELECT kind, unnest(category_ids) AS category_id FROM kinds WHERE kind <> 'none')
SELECT category_id,
       CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
       CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
FROM events GROUP BY category_id
