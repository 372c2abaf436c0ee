-- Each attempt with the path and the query parameters of its link.
SELECT * EXCLUDE (pieces), pieces.path AS path, [
    {'name': split_part(pair, '=', 1), 'content': pair[strpos(pair, '=') + 1:]}
    FOR pair IN string_split(pieces.query, '&') IF contains(pair, '=')
] AS parameters
FROM (SELECT *, url_pieces(trimmed(url)) AS pieces FROM distinct_attempts)
