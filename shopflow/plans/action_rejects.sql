-- Raw actions whose action time is not a real 'yyyy-MM-dd HH:mm:ss', one per seq.
SELECT DISTINCT ON (seq) seq, action_time,
       CASE WHEN action_time IS NULL THEN 'null_time' ELSE 'bad_time' END AS reason
FROM user_visit_action
WHERE action_time IS NULL
   OR NOT regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
   OR try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NULL
