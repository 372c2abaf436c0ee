-- The fleet's error and write ratios at each minute.
WITH sums AS (
    SELECT
        window_end, minutes,
        sum(rate) FILTER (metric_name = 'processing_errors_total') AS errors,
        sum(rate) FILTER (metric_name = 'messages_consumed_total') AS consumed,
        sum(rate) FILTER (metric_name = 'processing_errors_total' AND is_download)
            AS download_errors,
        sum(rate) FILTER (metric_name = 'messages_consumed_total' AND is_download) AS downloads,
        sum(rate) FILTER (metric_name = 'table_writes_total' AND field(labels, 'success') = 'true')
            AS good_writes,
        sum(rate) FILTER (metric_name = 'table_writes_total') AS writes
    FROM (SELECT *, contains(field(labels, 'topic'), 'downloads') AS is_download
        FROM series_at_minutes)
    GROUP BY 1, 2
), parts AS (
    SELECT
        window_end, minutes,
        unnest(['error_rate', 'download_failure_rate', 'write_success_rate']) AS ratio_name,
        unnest([errors, download_errors, good_writes]) AS numerator,
        unnest([consumed, downloads, writes]) AS denominator
    FROM sums
)
SELECT *, numerator / nullif(denominator, 0) AS ratio FROM parts WHERE denominator IS NOT NULL
