WITH cut AS (
    SELECT attempt_id,
    regexp_extract(url, '(?s)^([^?#]*\??)([^#]*)(.*)$', ['head', 'query', 'tail']) AS url
    FROM distinct_attempts
), marked AS (
    SELECT *, [
        {'text': pair, 'is_secret': contains(pair, '=') AND lower(split_part(pair, '=', 1)) IN (
            'sig', 'signature', 'sv', 'se', 'st', 'sp', 'sr', 'spr', 'x-amz-signature',
            'x-amz-credential', 'x-amz-security-token', 'token', 'access_token', 'api_key',
            'apikey', 'key', 'secret', 'password', 'pwd', 'auth', 'authorization'
        )}
        FOR pair IN string_split(url.query, '&')
    ] AS pairs
    FROM cut
)
SELECT
    attempt_id,
    url.head || array_to_string([
        if(pair.is_secret, split_part(pair.text, '=', 1) || '=[REDACTED]', pair.text)
            FOR pair IN pairs
    ], '&') || url.tail AS safe_url,
    coalesce(len([pair FOR pair IN pairs IF pair.is_secret]), 0)::INTEGER AS redacted_count
FROM marked
