WITH files AS (
    SELECT
        attempt_id,
        list_prepend(path, [
            list_filter(parameters, lambda pair: pair.name = wanted)[1].content
            FOR wanted IN ['filename', 'file', 'name']
        ]) AS names,
        [
            lower(string_split(name, '.')[-1])
            FOR name IN names IF contains(name, '.') AND NOT ends_with(name, '.')
        ][1] AS extension,
        lower(trimmed(string_split(nullif(content_type, ''), ';')[1])) AS mime
    FROM attempt_links
    WHERE downloaded
), pairs(known_extension, known_mime) AS (VALUES
    ('pdf', 'application/pdf'), ('xml', 'application/xml'), ('xml', 'text/xml'),
    ('txt', 'text/plain'), ('jpg', 'image/jpeg'), ('jpeg', 'image/jpeg'), ('tif', 'image/tiff'),
    ('tiff', 'image/tiff'), ('png', 'image/png'), ('gif', 'image/gif'), ('bmp', 'image/bmp'),
    ('webp', 'image/webp'), ('mov', 'video/quicktime'), ('mp4', 'video/mp4')
), untyped AS (
    SELECT unnest(['csv', 'json', 'html', 'htm', 'xls', 'xlsx', 'doc', 'docx', 'esx'])
)
SELECT attempt_id, extension, mime, CASE
    WHEN extension IS NULL THEN 'no_extension'
    WHEN extension NOT IN (SELECT known_extension FROM pairs UNION SELECT * FROM untyped)
        THEN 'extension_not_allowed'
    WHEN mime IS NULL THEN 'ok'
    WHEN mime NOT IN (SELECT known_mime FROM pairs) THEN 'type_not_allowed'
    WHEN known_mime IS NULL AND extension NOT IN (SELECT * FROM untyped) THEN 'mismatch'
    ELSE 'ok'
END AS verdict
FROM files LEFT JOIN pairs ON known_extension = extension AND known_mime = mime
