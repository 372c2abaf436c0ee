WITH failed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM api_requests AS later
        WHERE later.resource = request.resource AND later.requested_id = request.requested_id
            AND later.http_status = 200
            AND (later.fetched_at, later.fetch_id) > (request.fetched_at, request.fetch_id)
    ) AS has_recovered
    FROM api_requests AS request
    WHERE http_status <> 200
)
SELECT
    resource, fetched_at::DATE AS fetch_date, http_status,
    CASE
        WHEN http_status = 401 THEN 'Unauthorized'
        WHEN http_status = 403 THEN 'Forbidden'
        WHEN http_status = 404 THEN 'Not found'
        WHEN http_status = 429 THEN 'Rate limited'
        WHEN http_status IN (500, 502, 503, 504) THEN 'Server error'
        WHEN http_status BETWEEN 400 AND 499 THEN 'Client error'
        ELSE 'HTTP error'
    END AS label,
    CASE
        WHEN http_status = 401 THEN 'auth'
        WHEN http_status BETWEEN 400 AND 499 AND http_status <> 429 THEN 'permanent'
        ELSE 'transient'
    END AS category,
    category = 'transient' AS retryable,
    count(*) AS failures,
    count(DISTINCT requested_id) AS distinct_ids,
    count(*) FILTER (has_recovered) AS recovered
FROM failed
GROUP BY resource, fetch_date, http_status
