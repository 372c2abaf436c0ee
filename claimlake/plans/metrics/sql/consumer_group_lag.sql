WITH lags AS (
    SELECT
        window_end,
        coalesce(field(labels, 'consumer_group'), 'unknown') AS consumer_group,
        coalesce(field(labels, 'topic'), 'unknown') AS topic,
        coalesce(as_integer(field(labels, 'partition')), 0) AS partition_id,
        trunc(last_reading)::BIGINT AS lag
    FROM series_in_windows
    WHERE metric_name = 'consumer_lag'
), per_topic AS (
    SELECT
        window_end, consumer_group, topic, sum(lag)::BIGINT AS topic_lag,
        list({'partition_id': partition_id, 'lag': lag} ORDER BY partition_id, lag) AS members
    FROM lags
    GROUP BY 1, 2, 3
)
SELECT
    window_end, consumer_group, sum(topic_lag)::BIGINT AS total_lag,
    list({'topic': topic, 'total_lag': topic_lag, 'partitions': members} ORDER BY topic) AS topics
FROM per_topic
GROUP BY 1, 2
