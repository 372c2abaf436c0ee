SELECT
    coalesce(sum(copies), 0)::BIGINT AS total_rows,
    count(*) AS unique_trace_ids,
    total_rows - unique_trace_ids AS duplicate_rows,
    coalesce((20000 * duplicate_rows + total_rows) // nullif(2 * total_rows, 0), 0) / 100
        AS duplicate_percentage,
    CASE
        WHEN duplicate_rows = 0 THEN 'none'
        WHEN duplicate_percentage > 10 THEN 'high'
        WHEN duplicate_percentage > 1 THEN 'moderate'
        ELSE 'acceptable'
    END AS band,
    count(*) FILTER (copies > 1) AS duplicated_ids,
    max(copies) FILTER (copies > 1) AS max_copies,
    avg(span_seconds) FILTER (copies > 1) AS avg_span_seconds,
    max(span_seconds) FILTER (copies > 1) AS max_span_seconds,
    (SELECT count(attachments) FROM estimate_event_table_load) AS with_attachments,
    (SELECT count(*) FROM estimate_event_table_load WHERE attachments IS NULL)
        AS without_attachments
FROM stored_traces
