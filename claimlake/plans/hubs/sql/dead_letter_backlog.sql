SELECT
    hub, taken_at, count(*) AS partition_count,
    coalesce(sum(end_seq - begin_seq) FILTER (NOT is_empty AND end_seq > begin_seq), 0)::BIGINT
        AS message_count,
    max(last_enqueued_at) FILTER (NOT is_empty) AS newest_at,
    seconds_between(newest_at, taken_at) AS newest_age_seconds
FROM partition_snapshots
WHERE contains(hub, 'dlq')
GROUP BY hub, taken_at
