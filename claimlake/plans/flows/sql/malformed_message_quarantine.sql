WITH messages AS (
    SELECT
        'estimate' AS source, partition_id, msg_offset, enqueued_at, topic, msg_key, body,
        field(doc, 'type') AS type_text,
        coalesce(field(doc, 'traceId'), field(doc, 'trace_id')) AS id_text,
        true AS has_time
    FROM estimate_bodies
    UNION ALL
    SELECT
        'platform', partition_id, msg_offset, enqueued_at, topic, msg_key, body,
        type_text, project_text, iso_time(written_time) IS NOT NULL
    FROM platform_fields
)
SELECT
    source, partition_id, msg_offset, enqueued_at,
    CASE
        WHEN blank(body) THEN 'empty_body'
        WHEN as_object(body) IS NULL THEN 'not_an_object'
        WHEN blank(type_text) THEN 'missing_type'
        WHEN blank(id_text) THEN 'missing_id'
        WHEN NOT has_time THEN 'bad_time'
    END AS reason,
    topic || '.dlq' AS dlq_topic,
    coalesce(nullif(msg_key, ''), 'dlq-' || msg_offset) AS dlq_key,
    body AS original_body,
    'permanent' AS error_category
FROM messages
WHERE reason IS NOT NULL
