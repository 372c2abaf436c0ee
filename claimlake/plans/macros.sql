-- How the statements read loosely typed text, JSON, URLs and times.

CREATE MACRO trimmed(_text) AS
    regexp_replace(_text, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g');

CREATE MACRO clean(_text) AS nullif(trimmed(_text), '');

CREATE MACRO blank(_text) AS clean(_text) IS NULL;

CREATE MACRO as_integer(_text) AS
    try_cast(regexp_extract(trimmed(_text), '^[+-]?[0-9]+$') AS BIGINT);

CREATE MACRO number_text(_text) AS
    nullif(regexp_extract(trimmed(_text), '^[+-]?[0-9]+(\.[0-9]+)?$'), '');

CREATE MACRO as_flag(_text) AS lower(_text) IN ('true', '1', 'yes');

CREATE MACRO iso_time(_text) AS
    try_cast(regexp_extract(
        trimmed(_text),
        '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?$'
    ) AS TIMESTAMPTZ);

CREATE MACRO time_text(_text) AS replace(clean(_text), 'Z', '+00:00');

CREATE MACRO shortened(_text) AS
    CASE WHEN length(_text) > 500 THEN left(_text, 497) || '...' ELSE _text END;

CREATE MACRO as_object(_text) AS CASE WHEN try(json_type(_text)) = 'OBJECT' THEN _text END;

CREATE MACRO field(_json, _path) AS json_extract_string(_json, '$.' || _path);

CREATE MACRO name_uuid(_namespace, _name) AS
    list_transform(
        [sha1(unhex(replace(_namespace, '-', '')) || encode(_name))],
        lambda digest: concat_ws(
            '-', digest[1:8], digest[9:12], '5' || digest[14:16],
            printf('%x', 8 + ('0x' || digest[17])::INTEGER % 4) || digest[18:20], digest[21:32]
        )
    )[1];

CREATE MACRO url_pieces(_url) AS
    regexp_extract(
        _url,
        '(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)(?::\d*)?'
        || '(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$',
        ['scheme', 'host', 'path', 'query']
    );

CREATE MACRO header_value(_headers, _name) AS
    list_filter(_headers, lambda pair: pair.name = _name)[-1].content;

CREATE MACRO retry_delay(_retries) AS to_seconds([300, 600, 1200, 2400][_retries::BIGINT + 1]);

CREATE MACRO seconds_between(_start, _end) AS (epoch_us(_end) - epoch_us(_start)) / 1e6;

CREATE MACRO next_multiple(_time, _seconds) AS
    to_timestamp(
        (epoch_us(_time) + _seconds * 1000000::BIGINT - 1) // 1000000 // _seconds * _seconds
    );

CREATE MACRO is_history(_time) AS _time < TIMESTAMPTZ '2024-01-16';

CREATE MACRO batch_stamp(_time) AS
    CASE WHEN is_history(_time) THEN TIMESTAMPTZ '2024-01-16' ELSE TIMESTAMPTZ '2024-02-01' END;
