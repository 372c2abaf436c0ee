WITH aged AS (
    SELECT *, seconds_between(iso_time(field(doc, 'utcDateTime')), enqueued_at) AS age
    FROM estimate_bodies
)
SELECT
    date_trunc('hour', enqueued_at) AS hour_start,
    count(*) AS message_count,
    count(*) FILTER (age > 3600) AS backfill_count,
    max(age) AS max_age_seconds,
    if(last(age ORDER BY enqueued_at, partition_id, msg_offset) > 3600, 'backfill', 'realtime')
        AS mode,
    if(mode = 'backfill', 2000, 100) AS batch_size
FROM aged
WHERE age IS NOT NULL
GROUP BY hour_start
