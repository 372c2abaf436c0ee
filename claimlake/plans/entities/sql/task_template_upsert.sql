WITH batches AS (
    SELECT
        task_id,
        arg_max(COLUMNS(* EXCLUDE (task_id, fetched_at, fetch_id)), (fetched_at, fetch_id)),
        batch_stamp(fetched_at) AS stamp
    FROM template_rows
    GROUP BY task_id, stamp
), applied AS (
    SELECT * FROM batches
    WINDOW in_turn AS (PARTITION BY task_id ORDER BY stamp)
    QUALIFY lag(modified_date) OVER in_turn IS NULL
        OR lag(modified_date) OVER in_turn <> modified_date
)
SELECT * EXCLUDE (stamp), min(stamp) OVER same_key AS created_at, stamp AS updated_at
FROM applied
WINDOW same_key AS (PARTITION BY task_id)
QUALIFY stamp = max(stamp) OVER same_key
