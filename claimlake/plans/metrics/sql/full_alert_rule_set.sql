WITH history AS (
    SELECT rule_name, fired_at, last_at FROM series_firings
    UNION ALL
    SELECT rule_name, fired_at, last_at FROM minute_firings
)
SELECT
    rule_name, severity, count(fired_at) AS firings,
    coalesce(sum(seconds_between(fired_at, last_at)), 0) AS firing_seconds,
    min(fired_at) AS first_fired_at, max(last_at) AS last_firing_at
FROM alert_rules LEFT JOIN history USING (rule_name)
GROUP BY 1, 2
