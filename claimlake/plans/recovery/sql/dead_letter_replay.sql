WITH letters AS (
    SELECT *, json_extract(as_object(body), '$.original_task') AS task
    FROM failure_messages
    WHERE topic IN ('estimate-dlq', 'platform-dlq') AND NOT blank(field(task, 'trace_id'))
)
SELECT
    topic, partition_id, msg_offset,
    replace(topic, 'dlq', if(field(task, 'event_type') IS NULL, 'downloads', 'enrichment')
        || '-pending')
        AS target_topic,
    field(task, 'trace_id') AS trace_id,
    field(task, 'media_id') AS media_id,
    coalesce(field(task, 'attachment_url'), field(task, 'download_url')) AS url,
    0 AS retry_count,
    list_sort(list_concat(
        [
            {'name': key, 'content': field(task, 'metadata."' || key || '"')}
            FOR key IN json_keys(task, '$.metadata')
            IF key NOT IN ('replayed_from_dlq', 'dlq_offset', 'dlq_partition')
        ],
        [
            {'name': 'replayed_from_dlq', 'content': 'true'},
            {'name': 'dlq_offset', 'content': msg_offset::VARCHAR},
            {'name': 'dlq_partition', 'content': partition_id::VARCHAR}
        ]
    )) AS metadata
FROM letters
