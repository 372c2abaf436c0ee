-- Valid estimate events that name an assignment, numbered in order of arrival.
SELECT
    *,
    clean(coalesce(field(doc, 'traceId'), field(doc, 'trace_id'))) AS trace_id,
    row_number() OVER (ORDER BY enqueued_at, partition_id, msg_offset) AS arrival
FROM estimate_bodies
WHERE NOT blank(field(doc, 'type')) AND trace_id IS NOT NULL
    AND field(payload, 'assignmentId') <> ''
