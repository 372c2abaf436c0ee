WITH batches AS (
    SELECT
        video_collaboration_id,
        arg_max(
            COLUMNS(* EXCLUDE (video_collaboration_id, fetched_at, fetch_id)),
            (fetched_at, fetch_id)
        ),
        batch_stamp(fetched_at) AS stamp
    FROM video_rows
    GROUP BY video_collaboration_id, stamp
)
SELECT * EXCLUDE (stamp), min(stamp) OVER same_key AS created_at, stamp AS updated_at
FROM batches
WINDOW same_key AS (PARTITION BY video_collaboration_id)
QUALIFY stamp = max(stamp) OVER same_key
