-- The ten sessions with most clicks in each of the ten top categories.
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
events AS (SELECT kind, unnest(category_ids) AS category_id FROM kinds WHERE kind <> 'none'),
top AS (
    SELECT category_id,
           count(*) FILTER (WHERE kind = 'click') AS c,
           count(*) FILTER (WHERE kind = 'order') AS o,
           count(*) FILTER (WHERE kind = 'pay') AS p
    FROM events GROUP BY category_id
    ORDER BY c DESC, o DESC, p DESC, category_id LIMIT 10
),
clicks AS (
    SELECT click_category_id AS category_id, session_id, count(*) AS click_count
    FROM valid WHERE click_category_id IN (SELECT category_id FROM top)
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id NULLS LAST) AS rank
    FROM clicks
)
SELECT category_id, session_id, CAST(click_count AS BIGINT) AS click_count, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10
