WITH monitored AS (
    SELECT scrape_id, domain || unnest([
        '-events', '-dlq', '-downloads-pending', '-downloads-cached', '-downloads-results'
    ]) AS topic
    FROM (SELECT scrape_id, unnest(['estimate', 'platform']) AS domain FROM metric_scrapes)
)
SELECT
    scrape_id, topic,
    coalesce(sum(amount) FILTER (metric_name = 'consumer_lag'), 0)::BIGINT AS total_lag,
    coalesce(sum(amount) FILTER (metric_name = 'messages_consumed_total'), 0)::BIGINT
        AS messages_consumed,
    coalesce(sum(amount) FILTER (metric_name = 'messages_produced_total'), 0)::BIGINT
        AS messages_produced,
    count(DISTINCT coalesce(header_value(labels, 'partition'), ''))
        FILTER (metric_name = 'consumer_lag')
        AS partition_count
FROM monitored LEFT JOIN scraped_amounts USING (scrape_id, topic)
GROUP BY 1, 2
