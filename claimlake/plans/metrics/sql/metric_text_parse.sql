WITH lines AS (
    SELECT scrape_id, unnest(page) AS line, generate_subscripts(page, 1) AS line_no
    FROM (SELECT scrape_id, string_split(exposition, chr(10)) AS page FROM metric_scrapes)
), cut AS (
    SELECT *, regexp_extract(
        trimmed(line),
        '^(\w+)(?:\{([^}]*)\})?\s+([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|Inf|-Inf)$',
        ['name', 'braced', 'reading']
    ) AS pieces
    FROM lines
), paired AS (
    SELECT *, [
        regexp_extract(pair, '(\w+)="([^"]*)"', ['name', 'content'])
        FOR pair IN regexp_extract_all(pieces.braced, '\w+="[^"]*"')
    ] AS pairs
    FROM cut
    WHERE pieces.name <> ''
)
SELECT
    scrape_id, line_no::INTEGER AS line_no, pieces.name AS metric_name,
    [
        {'name': wanted, 'content': header_value(pairs, wanted)}
        FOR wanted IN list_sort(list_distinct([found.name FOR found IN pairs]))
    ] AS labels,
    try_cast(pieces.reading AS DOUBLE) AS reading
FROM paired
