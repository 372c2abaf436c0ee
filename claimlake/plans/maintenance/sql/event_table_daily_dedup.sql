SELECT
    partition_id, msg_offset, trace_id, ingested_at, event_date, status_subtype, assignment_id,
    attachments, if(blank(trace_id), 0, count(*) OVER (PARTITION BY trace_id) - 1) AS copies_removed
FROM estimate_event_table_load
QUALIFY blank(trace_id) OR row_number() OVER (
    PARTITION BY trace_id ORDER BY ingested_at, enqueued_at, partition_id, msg_offset
) = 1
