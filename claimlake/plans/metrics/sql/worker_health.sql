WITH workers AS (
    SELECT
        window_end, instance_id, labels, if(last_reading = 1, 'up', 'down') AS status,
        coalesce(field(labels, 'domain'), 'unknown') || '-'
            || coalesce(field(labels, 'worker_type'), 'unknown') AS consumer_group
    FROM series_in_windows
    WHERE metric_name = 'up'
)
SELECT
    workers.*, total_lag AS group_lag,
    count(*) OVER fleet AS workers_total,
    count(*) FILTER (status = 'down') OVER fleet AS workers_down,
    if(workers_down = 0, 'healthy', 'unhealthy') AS overall
FROM workers LEFT JOIN consumer_group_lag USING (window_end, consumer_group)
WINDOW fleet AS (PARTITION BY window_end)
