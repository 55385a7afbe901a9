-- Clicks per 10-second bucket inside every 60-second window sliding by 10 seconds.
WITH msgs AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) *, string_split(value, ' ') AS f
    FROM ad_click_log
),
clicks AS (
    SELECT kafka_partition, kafka_offset, TRY_CAST(f[1] AS BIGINT) AS ms,
           epoch_ms(TRY_CAST(f[1] AS BIGINT)) AS ts, f[2] AS area, f[3] AS city,
           f[4] AS user_id, f[5] AS ad_id, arrival_time,
           CAST(epoch_ms(TRY_CAST(f[1] AS BIGINT)) AS DATE) AS day
    FROM msgs
    WHERE value IS NOT NULL AND len(f) >= 5 AND regexp_full_match(f[1], '[0-9]{1,15}')
      AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
),
buckets AS (SELECT (ms // 10000) * 10 AS b, count(*) AS n FROM clicks GROUP BY 1),
windows AS (SELECT b - 10 * k AS s, b, n FROM buckets, range(0, 6) r(k))
SELECT make_timestamp((s) * 1000000) AS window_start, make_timestamp((s + 60) * 1000000) AS window_end,
       make_timestamp((b) * 1000000) AS bucket_start, CAST(n AS BIGINT) AS click_count
FROM windows
