-- Hours in which an ad gets at least 10 clicks and 5 times the median of the 24 hours before.
WITH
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
, counts AS (
    SELECT ad_id, ms // 3600000 AS h, count(*) AS n FROM clicks GROUP BY 1, 2
),
filled AS (
    SELECT c.ad_id, c.h, c.n, coalesce(b.n, 0) AS earlier
    FROM counts c CROSS JOIN range(1, 25) r(back) LEFT JOIN counts b ON b.ad_id = c.ad_id AND b.h = c.h - back
    WHERE c.n >= 10
)
SELECT ad_id, make_timestamp(h * 3600000000) AS hour, any_value(n) AS click_count, median(earlier) AS baseline
FROM filled GROUP BY ad_id, h HAVING any_value(n) >= 5 * median(earlier)
