WITH tails AS (
    SELECT DISTINCT file_path, line_no, as_object(line_text) AS doc
    FROM log_lines
    QUALIFY dense_rank() OVER (PARTITION BY file_path ORDER BY line_no DESC) <= 500
)
SELECT
    file_path, line_no,
    coalesce(field(doc, 'ts'), '') AS ts,
    coalesce(field(doc, 'logger'), '') AS logger,
    field(doc, 'message') AS message,
    coalesce(field(doc, 'domain'), '') AS domain,
    coalesce(field(doc, 'stage'), '') AS stage,
    coalesce(field(doc, 'worker_id'), '') AS worker_id,
    field(doc, 'trace_id') AS trace_id
FROM tails
WHERE field(doc, 'level') = 'ERROR' AND contains(trace_id, 'a') AND message ILIKE '%timeout%'
