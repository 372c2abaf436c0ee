WITH signed AS (
    SELECT
        attempt_id, finished_at,
        CASE
            WHEN contains(url, 'media.platform.example') THEN 'platform'
            WHEN regexp_matches(lower(url), 'x-amz-date|x-amz-expires') THEN 's3'
            ELSE 'unknown'
        END AS url_type,
        [
            {'name': if(url_type = 's3', lower(pair.name), pair.name), 'content': pair.content}
            FOR pair IN list_reverse(parameters) IF pair.content <> '' AND url_type <> 'unknown'
        ] AS filled,
        header_value(filled, if(url_type = 's3', 'x-amz-date', 'systemDate')) AS date_text,
        header_value(filled, if(url_type = 's3', 'x-amz-expires', 'expires')) AS life_text
    FROM attempt_links
), timed AS (
    SELECT
        *,
        CASE
            WHEN url_type = 'platform' THEN as_integer(date_text)
            WHEN length(date_text) = 16 THEN epoch_ms(try_strptime(date_text, '%Y%m%dT%H%M%SZ'))
        END AS signed_ms,
        as_integer(life_text)::HUGEINT * if(url_type = 's3', 1000, 1) AS life_ms,
        coalesce(
            signed_ms BETWEEN -62135596800000 AND 253402300799999
                AND signed_ms + life_ms BETWEEN -62135596800000 AND 253402300799999,
            false
        ) AS is_readable
    FROM signed
)
SELECT
    attempt_id, url_type,
    CASE WHEN is_readable THEN make_timestamp(signed_ms * 1000)::TIMESTAMPTZ END AS signed_at,
    CASE WHEN is_readable THEN make_timestamp((signed_ms + life_ms)::BIGINT * 1000)::TIMESTAMPTZ END
        AS expires_at,
    CASE WHEN is_readable THEN floor(life_ms / 1000)::BIGINT END AS ttl_seconds,
    coalesce(finished_at >= expires_at, false) AS expired,
    CASE
        WHEN url_type = 'unknown' THEN NULL
        WHEN date_text IS NULL THEN 'missing_date'
        WHEN life_text IS NULL THEN 'missing_expires'
        WHEN NOT is_readable THEN 'unreadable'
    END AS parse_error
FROM timed
