WITH batches AS (
    SELECT
        assignment_id,
        arg_max(
            COLUMNS(* EXCLUDE (assignment_id, fetched_at, fetch_id)), (fetched_at, fetch_id)
        ),
        batch_stamp(fetched_at) AS stamp
    FROM task_rows
    GROUP BY assignment_id, stamp
)
SELECT * EXCLUDE (stamp), min(stamp) OVER same_key AS created_at, stamp AS updated_at
FROM batches
WINDOW same_key AS (PARTITION BY assignment_id)
QUALIFY stamp = max(stamp) OVER same_key
