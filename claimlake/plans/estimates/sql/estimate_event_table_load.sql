SELECT
    partition_id, msg_offset, enqueued_at,
    field(doc, 'type') AS type,
    string_split(type, '.')[-1] AS status_subtype,
    field(doc, 'version') AS version,
    iso_time(field(doc, 'utcDateTime')) AS ingested_at,
    ingested_at::DATE AS event_date,
    field(doc, 'traceId') AS trace_id,
    coalesce(field(doc, 'event_id'), field(doc, 'eventId')) AS event_id,
    field(payload, 'description') AS description,
    field(payload, 'assignmentId') AS assignment_id,
    field(payload, 'originalAssignmentId') AS original_assignment_id,
    field(payload, 'xnAddress') AS xn_address,
    field(payload, 'carrierId') AS carrier_id,
    field(payload, 'estimateVersion') AS estimate_version,
    field(payload, 'note') AS note,
    field(payload, 'author') AS author,
    field(payload, 'senderReviewerName') AS sender_reviewer_name,
    field(payload, 'senderReviewerEmail') AS sender_reviewer_email,
    field(payload, 'carrierReviewerName') AS carrier_reviewer_name,
    field(payload, 'carrierReviewerEmail') AS carrier_reviewer_email,
    field(payload, 'dateTime') AS event_datetime_mdt,
    nullif(array_to_string(
        list_filter(field(payload, 'attachments[*]'), lambda url: url <> ''), ','
    ), '') AS attachments,
    field(payload, 'adm.coverageLoss.claimNumber') AS claim_number,
    field(payload, 'contact.type') AS contact_type,
    field(payload, 'contact.name') AS contact_name,
    field(payload, 'contact.contactMethods.phone.type') AS contact_phone_type,
    field(payload, 'contact.contactMethods.phone.number') AS contact_phone_number,
    field(payload, 'contact.contactMethods.phone.extension') AS contact_phone_extension,
    field(payload, 'contact.contactMethods.email.address') AS contact_email_address,
    body AS raw_json,
    TIMESTAMPTZ '2024-02-01' AS created_at
FROM estimate_bodies
WHERE regexp_full_match(field(doc, 'utcDateTime'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?')
    AND ingested_at IS NOT NULL
