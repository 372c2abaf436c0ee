SELECT
    file_path, line_no,
    CASE
        WHEN regexp_matches(
            both_texts,
            'commitfailederror|failed to commit transaction|transaction conflict|version conflict'
            || '|concurrent modification|connectionerror|connection (refused|reset|aborted)'
            || '|no route to host|network unreachable|name resolution|dns'
            || '|socket|broken pipe|timeout'
        ) THEN 'transient'
        WHEN regexp_matches(both_texts,
            '302|401|unauthorized|authentication|token expired|invalid token')
            THEN 'auth'
        WHEN regexp_matches(both_texts, '429|throttl|rate limit|50[234]') THEN 'transient'
        WHEN regexp_matches(both_texts, '403|forbidden|access denied|404|not found')
            THEN 'permanent'
        ELSE 'unknown'
    END AS text_class,
    text_class <> 'permanent' AS retryable,
    CASE
        WHEN contains(error_text, 'timeout') THEN 'timeout'
        WHEN regexp_matches(error_text, '429|throttl') THEN 'throttling'
        WHEN contains(error_text, '503') THEN 'service_unavailable'
        WHEN regexp_matches(error_text, '404|not found') THEN 'not_found'
        WHEN regexp_matches(error_text, '403|forbidden') THEN 'forbidden'
        WHEN contains(error_text, 'expired') THEN 'token_expired'
    END AS error_type,
    CASE
        WHEN status IN (302, 401) THEN 'auth'
        WHEN status = 429 OR status >= 500 THEN 'transient'
        WHEN status >= 400 THEN 'permanent'
        WHEN status IS NOT NULL THEN 'unknown'
    END AS status_class
FROM logged_exceptions
WHERE error_name IS NOT NULL
