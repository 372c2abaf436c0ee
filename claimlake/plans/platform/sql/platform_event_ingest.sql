WITH RECURSIVE arrivals AS (
    SELECT *, row_number() OVER (ORDER BY enqueued_at, partition_id, msg_offset) AS arrival
    FROM platform_event_table_load
), chain AS (
    SELECT trace_id, min(arrival) AS arrival, min(enqueued_at) AS kept_at
    FROM arrivals
    GROUP BY trace_id
    UNION ALL
    SELECT trace_id, min(later.arrival), min(later.enqueued_at)
    FROM chain JOIN arrivals AS later USING (trace_id)
    WHERE later.enqueued_at >= kept_at + INTERVAL 24 HOUR
    GROUP BY trace_id
)
SELECT * EXCLUDE (ingested_at, event_date, created_at, arrival), 0 AS retry_count
FROM arrivals SEMI JOIN chain USING (arrival)
