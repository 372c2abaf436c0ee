SELECT
    window_end, coalesce(field(labels, 'name'), 'unknown') AS breaker,
    count(*) AS series_count,
    count(*) FILTER (last_reading = 1) AS open_count,
    max(last_reading) AS max_code,
    CASE max_code WHEN 0 THEN 'closed' WHEN 1 THEN 'open' WHEN 2 THEN 'half-open' ELSE 'unknown' END
        AS state
FROM series_in_windows
WHERE metric_name = 'circuit_breaker_state'
GROUP BY 1, 2
