-- Messages of the retry topics with their routing headers read.
SELECT
    *,
    header_value(headers, 'retry_count') AS count_header,
    header_value(headers, 'scheduled_retry_time') AS time_header,
    header_value(headers, 'target_topic') AS target_topic,
    as_integer(count_header) AS retry_count,
    iso_time(time_header) AS due_at
FROM failure_messages
WHERE topic IN ('estimate-retry', 'platform-retry')
