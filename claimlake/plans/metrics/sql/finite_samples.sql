-- Distinct finite samples, each with the rise since its series' sample before.
SELECT
    *,
    lag(sampled_at) OVER series AS previous_at,
    if(reading < lag(reading) OVER series, reading, reading - lag(reading) OVER series) AS rise
FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(reading))
WINDOW series AS (PARTITION BY instance_id, metric_name, labels ORDER BY sampled_at)
