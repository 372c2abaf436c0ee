-- Each counter's rate over five and over ten minutes at each of its samples.
WITH ranges AS (
    SELECT instance_id, metric_name, labels, sampled_at AS ends_at, unnest([5, 10]) AS minutes
    FROM finite_samples
    WHERE ends_with(metric_name, '_total')
)
SELECT
    instance_id, metric_name, labels, minutes, ends_at AS sampled_at,
    count(*)::INTEGER AS sample_count,
    sum(rise) FILTER (previous_at > ends_at - to_minutes(minutes)) AS increase,
    increase / seconds_between(min(inside.sampled_at), ends_at) AS rate
FROM ranges JOIN finite_samples AS inside USING (instance_id, metric_name, labels)
WHERE epoch_us(ends_at) - epoch_us(inside.sampled_at) BETWEEN 0 AND minutes * 60000000 - 1
GROUP BY instance_id, metric_name, labels, minutes, ends_at
