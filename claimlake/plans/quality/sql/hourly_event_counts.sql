SELECT
    date_trunc('hour', ingested_at) AS hour_start,
    count(*) AS total_rows,
    count(DISTINCT [trace_id]) AS unique_events
FROM estimate_event_table_load
GROUP BY hour_start
