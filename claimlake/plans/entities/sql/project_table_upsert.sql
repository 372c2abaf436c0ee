WITH batches AS (
    SELECT
        project_id,
        arg_max(
            COLUMNS(* EXCLUDE (project_id, fetched_at, fetch_id)), (fetched_at, fetch_id)
        ),
        batch_stamp(fetched_at) AS stamp
    FROM project_rows
    GROUP BY project_id, stamp
)
SELECT * EXCLUDE (stamp), min(stamp) OVER same_key AS created_at, stamp AS updated_at
FROM batches
WINDOW same_key AS (PARTITION BY project_id)
QUALIFY stamp = max(stamp) OVER same_key
