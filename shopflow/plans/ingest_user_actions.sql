-- The typed actions table: valid actions, one per seq.
WITH valid AS (
    SELECT DISTINCT ON (seq) *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT seq, CAST(t AS DATE) AS date, user_id, session_id, page_id, t AS action_time,
       search_keyword, NULLIF(click_category_id, -1) AS click_category_id,
       NULLIF(click_product_id, -1) AS click_product_id,
       list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda x: trim(x)), lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL AND regexp_full_match(x, '[+-]?[0-9]+')), lambda x: x::BIGINT) AS order_category_ids,
       list_transform(list_filter(list_transform(string_split(order_product_ids, ','), lambda x: trim(x)), lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL AND regexp_full_match(x, '[+-]?[0-9]+')), lambda x: x::BIGINT) AS order_product_ids,
       list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: trim(x)), lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL AND regexp_full_match(x, '[+-]?[0-9]+')), lambda x: x::BIGINT) AS pay_category_ids,
       list_transform(list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: trim(x)), lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL AND regexp_full_match(x, '[+-]?[0-9]+')), lambda x: x::BIGINT) AS pay_product_ids,
       city_id
FROM valid
