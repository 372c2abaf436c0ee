WITH kept AS (
    SELECT 'estimate' AS source, trace_id, enqueued_at FROM estimate_event_ingest
    UNION ALL
    SELECT 'platform', trace_id, enqueued_at FROM platform_event_ingest
), held AS (
    SELECT source, TIMESTAMPTZ '2024-01-16' AS cleaned_at, trace_id, max(enqueued_at) AS seen_at
    FROM kept WHERE is_history(enqueued_at) GROUP BY source, trace_id
    UNION ALL
    SELECT source, TIMESTAMPTZ '2024-02-01', trace_id, max(enqueued_at)
    FROM kept WHERE enqueued_at > TIMESTAMPTZ '2024-01-15' GROUP BY source, trace_id
)
SELECT *, seen_at + INTERVAL 24 HOUR <= cleaned_at AS removed FROM held
