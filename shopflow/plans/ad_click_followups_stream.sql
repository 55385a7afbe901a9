-- Every click with every action of its user in the 30 minutes after it.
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
SELECT kafka_partition, kafka_offset, seq, c.user_id, ad_id, ts AS click_time, t AS action_time, page_id
FROM clicks c JOIN valid v ON c.user_id = CAST(v.user_id AS VARCHAR) AND t BETWEEN ts AND ts + INTERVAL 30 MINUTES
