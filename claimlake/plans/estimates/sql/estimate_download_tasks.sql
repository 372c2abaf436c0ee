WITH links AS (
    SELECT *, unnest(attachments) AS attachment_url, generate_subscripts(attachments, 1) AS position
    FROM estimate_event_ingest
), files AS (
    SELECT
        *,
        coalesce(nullif(string_split(url.path, '/')[-1], ''), 'unknown') AS file_name,
        regexp_extract(file_name, '\.([^.]*)$', 1) AS suffix
    FROM (SELECT *, url_pieces(attachment_url) AS url FROM links)
    WHERE lower(url.scheme) = 'https' AND NOT ends_with(url.path, '.') AND lower(url.host) IN (
        'exports.estimate.example', 'media.platform.example', 'files.platform.example'
    )
)
SELECT
    partition_id, msg_offset, position::INTEGER AS position, trace_id,
    name_uuid('63b5635e-4ed0-53e3-9381-ab45f5a83235', trace_id || ':' || attachment_url)
        AS media_id,
    attachment_url,
    concat_ws('/', status_subtype, assignment_id, trace_id, assignment_id) || '_'
        || CASE status_subtype
            WHEN 'firstNoticeOfLossReceived' THEN 'FNOL_'
            WHEN 'estimatePackageReceived' THEN coalesce(nullif(estimate_version, ''), 'unknown')
                || '_'
            ELSE ''
        END
        || left(file_name, length(file_name) - length(suffix)) || lower(suffix) AS blob_path,
    coalesce(nullif(upper(suffix), ''), 'UNKNOWN') AS file_type,
    status_subtype, assignment_id, estimate_version, original_timestamp, retry_count
FROM files
