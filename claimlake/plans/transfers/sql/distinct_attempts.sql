-- Each transfer attempt once, with the state in which it leaves its file.
SELECT DISTINCT
    *,
    greatest(coalesce(retry_count, 0), 0) AS retries,
    downloaded AND upload_error IS NULL AS is_stored,
    CASE
        WHEN downloaded THEN 'downloaded'
        WHEN error_category = 'circuit_open' THEN 'held'
        WHEN error_category = 'permanent' THEN 'dlq_permanent'
        WHEN retry_count >= 4 THEN 'dlq_exhausted'
        ELSE 'retry'
    END AS state
FROM transfer_attempts
