-- Valid clicks per UTC day, area, city and ad.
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
)
SELECT day, area, city, ad_id, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY ALL
