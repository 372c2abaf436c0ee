-- Each series' last reading and rate over the range that ends at each minute.
WITH placed AS (
    SELECT *, next_multiple(sampled_at, 60) + to_minutes(unnest(range(minutes))) AS window_end
    FROM (SELECT *, unnest([5, 10]) AS minutes FROM finite_samples)
    WHERE minutes = 5 OR metric_name = 'table_writes_total'
)
SELECT
    instance_id, metric_name, labels, minutes, window_end,
    arg_max(reading, sampled_at) AS last_reading,
    sum(rise) FILTER (previous_at > window_end - to_minutes(minutes))
        / seconds_between(min(sampled_at), max(sampled_at)) AS rate
FROM placed
GROUP BY instance_id, metric_name, labels, minutes, window_end
