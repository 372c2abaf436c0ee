WITH failures AS (
    SELECT attempt.*, clean(field(item, 'fullDownloadLink')) AS fresh_url
    FROM distinct_attempts AS attempt
    LEFT JOIN current_media AS media
        ON media.project_id = trimmed(owner_id) AND media.media_id = trimmed(attempt.media_id)
    WHERE lower(source_domain) = 'platform' AND NOT downloaded
)
SELECT
    attempt_id,
    coalesce(error_category, 'unknown') AS category,
    CASE
        WHEN state = 'retry' AND category IN ('transient', 'unknown')
            AND regexp_matches(lower(error_message),
                '403|forbidden|expired|access denied|unauthorized')
            THEN if(fresh_url IS NULL, 'dlq_refresh_failed', 'retry_refreshed')
        ELSE state
    END AS route,
    if(route = 'retry_refreshed', fresh_url, url) AS download_url,
    CASE WHEN route = 'retry_refreshed' THEN left(url, 200) END AS original_url,
    CASE WHEN route LIKE 'retry%' THEN retries + 1 END AS next_retry_count,
    CASE WHEN route LIKE 'retry%' THEN finished_at + retry_delay(retries) END AS retry_at
FROM failures
