WITH consumers AS (
    SELECT DISTINCT hub, unnest(checkpoints).consumer_group AS consumer_group
    FROM partition_snapshots
)
SELECT
    hub, consumer_group, partition_id, taken_at, end_seq,
    list_filter(checkpoints,
        lambda entry: entry.consumer_group = consumer_group)[-1].sequence_number
        AS checkpoint_seq,
    CASE
        WHEN is_empty THEN 0
        WHEN checkpoint_seq IS NOT NULL THEN greatest(end_seq - checkpoint_seq, 0)
    END AS lag
FROM partition_snapshots JOIN consumers USING (hub)
WHERE consumer_group IS NOT NULL
