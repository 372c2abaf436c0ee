WITH cycles AS (
    SELECT
        coalesce(worker_id, 'unknown') AS worker_id,
        time_bucket(INTERVAL 30 SECOND, finished_at) AS cycle_start,
        count(DISTINCT attempt_id) AS processed,
        count(DISTINCT attempt_id) FILTER (downloaded) AS succeeded,
        count(DISTINCT attempt_id) FILTER (NOT downloaded AND error_category = 'circuit_open')
            AS skipped,
        count(*) AS received,
        min(finished_at) AS first_at,
        max(finished_at) AS last_at
    FROM transfer_attempts
    GROUP BY 1, 2
)
SELECT
    worker_id, cycle_start, processed, succeeded, processed - succeeded - skipped AS failed,
    skipped,
    received - processed AS deduplicated, first_at, last_at, processed / 30 AS per_second,
    (sum(processed) OVER (PARTITION BY worker_id ORDER BY cycle_start))::BIGINT AS total_processed
FROM cycles
