-- One row per category event of valid actions, with its 1-based list position.
WITH valid AS (
    SELECT DISTINCT ON (seq) *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
kinds AS (
    SELECT seq, session_id, user_id, t AS action_time, CASE WHEN click_category_id <> -1 THEN 'click'
                WHEN order_category_ids IS NOT NULL THEN 'order'
                WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'none' END AS kind,
           CASE WHEN click_category_id <> -1 THEN [click_category_id]
                WHEN order_category_ids IS NOT NULL THEN list_transform(list_filter(list_transform(string_split(order_category_ids, ','), lambda x: trim(x)), lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL AND regexp_full_match(x, '[+-]?[0-9]+')), lambda x: x::BIGINT)
                WHEN pay_category_ids IS NOT NULL THEN list_transform(list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: trim(x)), lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL AND regexp_full_match(x, '[+-]?[0-9]+')), lambda x: x::BIGINT) END AS category_ids
    FROM valid
)
SELECT seq, CAST(p.i AS INTEGER) AS pos, kind, category_ids[p.i] AS category_id, session_id, user_id, action_time
FROM kinds, LATERAL (SELECT unnest(range(1, len(category_ids) + 1)) AS i) p
WHERE kind <> 'none'
