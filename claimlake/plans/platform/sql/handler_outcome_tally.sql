SELECT
    event_type,
    coalesce(any_value(handler), 'unhandled') AS handler,
    count(*) AS total,
    count(*) FILTER (outcome = 'succeeded') AS succeeded,
    count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (error_category IN ('permanent', 'auth')) AS failed_permanent,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(DISTINCT project_id) AS project_count,
    list_sort(list_distinct(list(error))) AS errors
FROM platform_event_enrichment
GROUP BY event_type
