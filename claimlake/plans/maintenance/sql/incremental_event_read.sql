SELECT
    partition_id, msg_offset, trace_id, status_subtype, assignment_id, ingested_at, event_date,
    attachments, max(ingested_at) FILTER (is_history(enqueued_at)) OVER () AS watermark
FROM estimate_event_table_load
QUALIFY ingested_at > watermark AND event_date <= DATE '2024-02-01' AND attachments IS NOT NULL
    AND status_subtype IN ('documentsReceived', 'firstNoticeOfLossReceived',
        'estimatePackageReceived')
