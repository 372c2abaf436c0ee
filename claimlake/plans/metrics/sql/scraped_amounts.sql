-- Finite scraped readings cut to whole numbers, with their topic.
SELECT *, header_value(labels, 'topic') AS topic, try_cast(trunc(reading) AS BIGINT) AS amount
FROM metric_text_parse
WHERE isfinite(reading)
