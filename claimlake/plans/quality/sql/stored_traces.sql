-- Each trace id of the event table with its copies and the time that they span.
SELECT
    trace_id, count(*) AS copies, min(ingested_at) AS first_ingested, max(ingested_at)
        AS last_ingested,
    seconds_between(first_ingested, last_ingested)::BIGINT AS span_seconds
FROM estimate_event_table_load
GROUP BY trace_id
