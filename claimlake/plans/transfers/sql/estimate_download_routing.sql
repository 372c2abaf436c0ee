SELECT
    attempt_id, media_id,
    if(downloaded, 'cached', state) AS route,
    CASE WHEN NOT downloaded THEN coalesce(error_category, 'unknown') END AS category,
    CASE WHEN route = 'retry' THEN retries + 1 END AS next_retry_count,
    CASE WHEN route = 'retry' THEN finished_at + retry_delay(retries) END AS retry_at,
    CASE
        WHEN route = 'dlq_permanent' THEN 'failed_permanent'
        WHEN route IN ('retry', 'dlq_exhausted') THEN 'failed'
    END AS result_status,
    CASE WHEN NOT downloaded THEN shortened(coalesce(nullif(error_message, ''), 'Download failed'))
        END
        AS last_error
FROM distinct_attempts
WHERE lower(source_domain) = 'estimate'
