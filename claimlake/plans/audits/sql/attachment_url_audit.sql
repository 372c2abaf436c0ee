WITH links AS (
    SELECT partition_id, msg_offset, unnest(urls) AS url, generate_subscripts(urls, 1) AS place
    FROM (SELECT *, field(payload, 'attachments[*]') AS urls FROM estimate_bodies)
)
SELECT
    partition_id, msg_offset, place::INTEGER AS position,
    nullif(lower(trim(pieces.host, '[]')), '') AS host,
    CASE
        WHEN coalesce(url, '') = '' THEN 'empty'
        WHEN host IS NULL THEN 'no_host'
        WHEN lower(pieces.scheme) NOT IN ('http', 'https') THEN 'bad_scheme'
        WHEN lower(pieces.scheme) <> 'https' THEN 'not_https'
        WHEN host IN ('localhost', '127.0.0.1', '0.0.0.0', '169.254.169.254') THEN 'blocked_host'
        WHEN regexp_full_match(
            host, '((10|127)\.\d+|172\.(1[6-9]|2\d|3[01])|192\.168|169\.254)\.\d+\.\d+'
        ) OR regexp_full_match(host, '::1|(fe[89ab].|f[cd]..):[0-9a-f:]*') THEN 'private_ip'
        WHEN host NOT IN (
            'exports.estimate.example', 'media.platform.example', 'files.platform.example'
        ) THEN 'not_allowed'
        ELSE 'ok'
    END AS verdict
FROM (SELECT *, url_pieces(url) AS pieces FROM links)
