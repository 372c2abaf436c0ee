WITH files AS (
    SELECT
        assignment_id,
        CASE
            WHEN bool_or(is_stored) THEN 'stored'
            WHEN bool_or(downloaded OR error_category = 'permanent' OR retries >= 4) THEN 'failed'
            WHEN count(attempt_id) > 0 THEN 'unfinished'
            ELSE 'untried'
        END AS fate,
        last(byte_count ORDER BY finished_at, attempt_id) FILTER (is_stored) AS size
    FROM estimate_download_tasks AS task
    LEFT JOIN distinct_attempts AS attempt
        ON trimmed(attempt.trace_id) = task.trace_id AND trimmed(url) = attachment_url
    GROUP BY assignment_id, task.trace_id, attachment_url
)
SELECT
    assignment_id,
    count(*) AS planned,
    count(*) FILTER (fate = 'stored') AS stored,
    count(*) FILTER (fate = 'failed') AS failed,
    count(*) FILTER (fate = 'unfinished') AS unfinished,
    count(*) FILTER (fate = 'untried') AS untried,
    coalesce(sum(size) FILTER (size > 0), 0)::BIGINT AS stored_bytes
FROM files
GROUP BY assignment_id
