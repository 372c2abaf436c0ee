WITH polls AS (
    SELECT
        hub, consumer_group, taken_at, count(*) AS partition_count,
        CASE WHEN bool_and(lag IS NOT NULL) THEN sum(lag)::BIGINT END AS total
    FROM partition_lag
    GROUP BY 1, 2, 3
)
SELECT
    hub, consumer_group, count(*) AS snapshot_count,
    list_reverse(list(total ORDER BY taken_at DESC)[1:30]) AS trend,
    max(taken_at) AS latest_at,
    last(total ORDER BY taken_at) AS latest_lag,
    last(partition_count ORDER BY taken_at) AS partition_count
FROM polls
GROUP BY 1, 2
