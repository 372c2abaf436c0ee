SELECT attempt_id, finished_at, media_id, http_status, duration_ms
FROM transfer_attempts
WHERE coalesce(http_status, 0) < 400 AND coalesce(byte_count, 0) >= 0
    AND coalesce(duration_ms, 0) > 250 AND source_domain <> 'platform'
ORDER BY duration_ms DESC, attempt_id
LIMIT 1000
