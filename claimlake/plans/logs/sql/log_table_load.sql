SELECT
    file_path, line_no,
    iso_time(coalesce(field(doc, 'ts'), field(doc, 'timestamp'))) AS logged_at,
    field(doc, 'level') AS level, field(doc, 'message') AS message, field(doc, 'logger') AS logger,
    field(doc, 'module') AS module, field(doc, 'trace_id') AS trace_id,
    field(doc, 'worker_id') AS worker_id, field(doc, 'cycle_id') AS cycle_id,
    field(doc, 'domain') AS domain, field(doc, 'stage') AS stage,
    field(doc, 'exception.stacktrace') AS exception,
    json_merge_patch(doc, '{
        "ts": null, "timestamp": null, "level": null, "message": null, "logger": null,
        "module": null, "trace_id": null, "worker_id": null, "cycle_id": null, "domain": null,
        "stage": null
    }')::VARCHAR AS properties
FROM log_documents
