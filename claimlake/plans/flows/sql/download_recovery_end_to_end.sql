WITH routed AS (
    SELECT attempt_id, 'estimate' AS domain, route, next_retry_count, retry_at, NULL AS download_url
    FROM estimate_download_routing WHERE route <> 'cached'
    UNION ALL
    SELECT attempt_id, 'platform', route, next_retry_count, retry_at, download_url
    FROM platform_download_routing
), judged AS (
    SELECT
        routed.*, trace_id, media_id, if(domain = 'platform', download_url, url) AS link,
        CASE WHEN route LIKE 'dlq%' THEN 'router' WHEN next_retry_count = 4 THEN 'scheduler' END
            AS dead_lettered_by,
        CASE
            WHEN route = 'held' THEN 'held'
            WHEN dead_lettered_by IS NOT NULL THEN if(blank(trace_id), 'unreplayable', 'replayed')
            WHEN retry_at > TIMESTAMPTZ '2024-02-01' THEN 'waiting'
            ELSE 'redelivered'
        END AS fate,
        fate IN ('replayed', 'redelivered') AS is_queued
    FROM routed JOIN (SELECT DISTINCT * FROM transfer_attempts) USING (attempt_id)
)
SELECT
    attempt_id, domain, trace_id, media_id, dead_lettered_by, fate,
    CASE WHEN is_queued THEN domain || '-downloads-pending' END AS target_topic,
    CASE fate WHEN 'replayed' THEN 0 WHEN 'redelivered' THEN next_retry_count END AS retry_count,
    CASE WHEN is_queued THEN link END AS url
FROM judged
