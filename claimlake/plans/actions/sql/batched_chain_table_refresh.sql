WITH RECURSIVE passed AS (
    SELECT DISTINCT label, enqueued_at, message_id, {
        'message_id': message_id, 'assignee': assignee, 'claim_number': claim_number,
        'type_of_loss': type_of_loss
    } AS item
    FROM action_worker_chain JOIN task_events USING (message_id)
    WHERE status = 'ok'
), openings AS (
    SELECT
        label,
        row_number() OVER arrival AS place,
        list(item) OVER (arrival ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_items,
        list(enqueued_at) OVER (arrival ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_times,
        enqueued_at + INTERVAL 6 HOUR AS deadline
    FROM passed
    WINDOW arrival AS (PARTITION BY label ORDER BY enqueued_at, message_id)
), sized AS (
    SELECT *, least(len(next_times), 1 + len([t FOR t IN next_times IF t < deadline])) AS size
    FROM openings
), batches AS (
    SELECT label, place, 1::BIGINT AS batch_no FROM sized WHERE place = 1
    UNION ALL
    SELECT label, place + size, batch_no + 1 FROM batches JOIN sized USING (label, place)
)
SELECT
    label, batch_no, size::INTEGER AS batch_size,
    CASE WHEN size = 10 THEN 'size' WHEN next_times[size] >= deadline THEN 'timeout' ELSE 'end' END
        AS closed_by,
    next_items[1:size] AS items, year(next_times[size])::INTEGER AS year,
    month(next_times[size])::INTEGER AS month, day(next_times[size])::INTEGER AS day
FROM batches JOIN sized USING (label, place)
