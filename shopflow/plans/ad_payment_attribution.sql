-- Clicks per ad, and the payments and buyers whose last earlier click was on it.
WITH valid AS (
    SELECT DISTINCT ON (seq) *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
msgs AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) *, string_split(value, ' ') AS f
    FROM ad_click_log
),
clicks AS (
    SELECT kafka_partition, kafka_offset, TRY_CAST(f[1] AS BIGINT) AS ms,
           epoch_ms(TRY_CAST(f[1] AS BIGINT)) AS ts, f[2] AS area, f[4] AS user_id, f[5] AS ad_id, arrival_time
    FROM msgs
    WHERE value IS NOT NULL AND len(f) >= 5 AND regexp_full_match(f[1], '[0-9]{1,15}')
      AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
)
, payments AS (
    SELECT seq, user_id, t FROM valid
    WHERE click_category_id = -1 AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL
),
credited AS (
    SELECT p.seq, p.user_id, c.ad_id
    FROM payments p JOIN clicks c ON c.user_id = CAST(p.user_id AS VARCHAR) AND c.ts <= p.t
    QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY c.ts DESC, c.ad_id) = 1
)
SELECT ad_id, count(*) AS click_count,
       coalesce(any_value(payment_count), 0) AS payment_count, coalesce(any_value(buyer_count), 0) AS buyer_count
FROM clicks LEFT JOIN (SELECT ad_id, count(*) AS payment_count, count(DISTINCT user_id) AS buyer_count
                       FROM credited GROUP BY 1) USING (ad_id)
GROUP BY 1
