-- Click messages that fail parsing, one per offset, with the first failing rule.
WITH msgs AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, value,
           string_split(value, ' ') AS f
    FROM ad_click_log
),
checked AS (
    SELECT kafka_partition, kafka_offset, value,
           CASE WHEN value IS NULL OR len(f) < 5 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(f[1], '[0-9]{1,15}') THEN 'bad_time'
                WHEN f[2] = '' OR f[3] = '' OR f[4] = '' OR f[5] = '' THEN 'empty_field' END AS reason
    FROM msgs
)
SELECT * FROM checked WHERE reason IS NOT NULL
