WITH workers AS (
    SELECT scrape_id, unnest(['download_worker', 'upload_worker', 'result_processor']) AS worker
    FROM metric_scrapes
), owned AS (
    SELECT scrape_id, amount, CASE
        WHEN contains(topic, 'pending') OR contains(topic, 'retry') THEN 'download_worker'
        WHEN contains(topic, 'cached') THEN 'upload_worker'
        WHEN contains(topic, 'results') THEN 'result_processor'
    END AS worker
    FROM scraped_amounts
    WHERE metric_name = 'processing_errors_total'
)
SELECT scrape_id, worker, coalesce(sum(amount), 0)::BIGINT AS errors
FROM workers LEFT JOIN owned USING (scrape_id, worker)
GROUP BY 1, 2
