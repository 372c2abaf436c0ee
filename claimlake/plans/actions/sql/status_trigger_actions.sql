WITH actions(status_subtype, action_type, target) AS (VALUES
    ('paymentProcessorAssigned', 'publish_to_topic', 'notifications.payment'),
    ('paymentProcessorAssigned', 'http_webhook', 'https://hooks.example/payment'),
    ('paymentProcessorAssigned', 'log', 'info'),
    ('estimateCreated', 'publish_to_topic', 'notifications.estimate'),
    ('documentsReceived', 'http_webhook', 'https://hooks.example/documents'),
    ('documentsReceived', 'log', 'info'),
    ('inspectionScheduled', 'log', 'info')
)
SELECT
    partition_id, msg_offset, action_type, target,
    CASE WHEN action_type = 'log' THEN CASE status_subtype
        WHEN 'paymentProcessorAssigned' THEN 'Payment assigned: ' || assignment_id
        WHEN 'documentsReceived' THEN 'Documents for ' || assignment_id
        ELSE status_subtype || ': ' || trace_id
    END END AS message,
    event_id, trace_id, status_subtype, assignment_id, estimate_version,
    len(attachments)::INTEGER AS attachment_count
FROM estimate_event_ingest JOIN actions USING (status_subtype)
