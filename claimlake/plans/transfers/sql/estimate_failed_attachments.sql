WITH failures AS (
    SELECT
        media_id, trace_id, url AS attachment_url,
        shortened(coalesce(nullif(if(downloaded, upload_error, error_message), ''),
            'Unknown error'))
            AS error_message,
        finished_at AS failed_at, retries AS retry_count, http_status,
        batch_stamp(finished_at) AS stamp, (finished_at, attempt_id) AS place
    FROM valid_estimate_results
    WHERE state = 'dlq_permanent' OR (downloaded AND upload_error IS NOT NULL)
), batches AS (
    SELECT media_id, arg_max(COLUMNS(* EXCLUDE (media_id, stamp, place)), place), stamp
    FROM failures
    GROUP BY media_id, stamp
)
SELECT * EXCLUDE (stamp), min(stamp) OVER same_key AS created_at
FROM batches
WINDOW same_key AS (PARTITION BY media_id)
QUALIFY stamp = max(stamp) OVER same_key
