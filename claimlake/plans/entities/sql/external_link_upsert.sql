WITH batches AS (
    SELECT
        link_id,
        arg_max(
            COLUMNS(* EXCLUDE (link_id, fetched_at, fetch_id)), (fetched_at, fetch_id)
        ),
        batch_stamp(fetched_at) AS stamp
    FROM link_rows
    GROUP BY link_id, stamp
)
SELECT * EXCLUDE (stamp), min(stamp) OVER same_key AS created_at, stamp AS updated_at
FROM batches
WINDOW same_key AS (PARTITION BY link_id)
QUALIFY stamp = max(stamp) OVER same_key
