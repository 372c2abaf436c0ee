WITH linked AS (
    SELECT
        * REPLACE (clean(media_id) AS media_id),
        1 + count(*) FILTER (state NOT IN ('held', 'retry'))
            OVER (file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS chain_no,
        lag(state) OVER file = 'retry'
            AND finished_at < lag(finished_at + retry_delay(retries)) OVER file AS is_early
    FROM distinct_attempts
    WHERE NOT blank(media_id)
    WINDOW file AS (PARTITION BY clean(media_id) ORDER BY finished_at, attempt_id)
)
SELECT
    media_id, chain_no::INTEGER AS chain_no,
    last(state ORDER BY finished_at, attempt_id) AS final_state,
    count(*) AS attempt_count,
    min(finished_at) AS started_at,
    max(finished_at) AS ended_at,
    count(*) FILTER (is_early) AS early_retries
FROM linked
GROUP BY ALL
