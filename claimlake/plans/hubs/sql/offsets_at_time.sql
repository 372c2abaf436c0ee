WITH against_targets AS (
    SELECT
        source, partition_id, {'enqueued_at': enqueued_at, 'msg_offset': msg_offset} AS message,
        unnest(generate_series(TIMESTAMPTZ '2024-01-01', TIMESTAMPTZ '2024-02-01', INTERVAL 1 DAY))
            AS target_time
    FROM all_messages
    WHERE source <> 'failure'
), found AS (
    SELECT
        source, partition_id, target_time,
        coalesce(min(message) FILTER (message.enqueued_at >= target_time), max(message)) AS chosen,
        count(*) FILTER (message.enqueued_at >= target_time) AS messages_to_replay
    FROM against_targets
    GROUP BY 1, 2, 3
)
SELECT
    source, partition_id, target_time, chosen.msg_offset AS msg_offset,
    chosen.enqueued_at AS enqueued_at, messages_to_replay = 0 AS at_end, messages_to_replay
FROM found
