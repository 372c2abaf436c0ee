WITH statuses AS (
    SELECT scrape_id, line_no, header_value(labels, 'component') AS component, reading = 1 AS is_up
    FROM metric_text_parse
    WHERE metric_name = 'connection_status'
)
SELECT
    scrape_id, instance_id, scraped_at,
    last(is_up ORDER BY line_no) FILTER (component = 'consumer') AS consumer_connected,
    last(is_up ORDER BY line_no) FILTER (component = 'producer') AS producer_connected,
    coalesce(consumer_connected OR producer_connected, false) AS connected
FROM metric_scrapes LEFT JOIN statuses USING (scrape_id)
GROUP BY 1, 2, 3
