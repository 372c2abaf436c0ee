WITH RECURSIVE openings AS (
    SELECT
        partition_id, enqueued_at,
        row_number() OVER arrival AS place,
        list(msg_offset) OVER (arrival ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_offsets,
        list(enqueued_at) OVER (arrival ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_times
    FROM estimate_messages
    WINDOW arrival AS (PARTITION BY partition_id ORDER BY enqueued_at, msg_offset)
), sized AS (
    SELECT *, least(
        len(next_times),
        1 + len([later FOR later IN next_times IF later < enqueued_at + INTERVAL 6 HOUR])
    ) AS size
    FROM openings
), batches AS (
    SELECT partition_id, place, 1::BIGINT AS batch_no FROM sized WHERE place = 1
    UNION ALL
    SELECT partition_id, place + size, batch_no + 1
    FROM batches JOIN sized USING (partition_id, place)
)
SELECT
    partition_id, batch_no, size::INTEGER AS batch_size, next_offsets[1:size] AS offsets,
    enqueued_at AS first_enqueued_at, next_times[size] AS last_enqueued_at,
    CASE
        WHEN size = 10 THEN 'size'
        WHEN last_enqueued_at >= enqueued_at + INTERVAL 6 HOUR THEN 'timeout'
        ELSE 'end'
    END AS closed_by
FROM batches JOIN sized USING (partition_id, place)
