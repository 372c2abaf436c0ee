WITH RECURSIVE nodes AS (
    SELECT enqueued_at, []::VARCHAR[] AS names, payload::JSON AS node
    FROM estimate_bodies
    WHERE payload IS NOT NULL
    UNION ALL
    SELECT enqueued_at, list_append(names, name), json_extract(node, '$."' || name || '"')
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes)
)
SELECT
    array_to_string(names, '.') AS path,
    array_to_string(list_transform(names, lambda name: lower(regexp_replace(
        regexp_replace(name, '(.)([A-Z][a-z]+)', '\1_\2', 'g'), '([a-z0-9])([A-Z])', '\1_\2', 'g'
    ))), '.') AS snake_path,
    count(*) AS message_count,
    count(*) FILTER (json_type(node) = 'NULL') AS null_count,
    min(enqueued_at) AS first_seen_at,
    path NOT IN (
        'description', 'assignmentId', 'originalAssignmentId', 'xnAddress', 'carrierId',
        'estimateVersion', 'note', 'author', 'senderReviewerName', 'senderReviewerEmail',
        'carrierReviewerName', 'carrierReviewerEmail', 'dateTime', 'attachments',
        'adm.coverageLoss.claimNumber', 'contact.type', 'contact.name',
        'contact.contactMethods.phone.type', 'contact.contactMethods.phone.number',
        'contact.contactMethods.phone.extension', 'contact.contactMethods.email.address'
    ) AS dropped
FROM nodes
WHERE json_type(node) <> 'OBJECT'
GROUP BY names
