SELECT
    partition_id, msg_offset, enqueued_at, trace_id,
    name_uuid('b8ec3745-17c7-5a5a-afbd-9b81a1a71824', trace_id) AS event_id,
    string_split(trimmed(field(doc, 'type')), '.')[-1] AS status_subtype,
    field(payload, 'assignmentId') AS assignment_id,
    field(payload, 'estimateVersion') AS estimate_version,
    coalesce(list_filter(field(payload, 'attachments[*]'), lambda url: url <> ''), [])
        AS attachments,
    iso_time(field(doc, 'utcDateTime')) AS original_timestamp,
    0 AS retry_count
FROM kept_estimates
