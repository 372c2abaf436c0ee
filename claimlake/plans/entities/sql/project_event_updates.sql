WITH updates AS (
    SELECT
        project_id,
        arg_max(master_file_name, (enqueued_at, partition_id, msg_offset))
            FILTER (event_type = 'PROJECT_MFN_ADDED') AS new_file_name,
        max(enqueued_at) FILTER (event_type = 'POLICYHOLDER_INVITED') AS policyholder_invited_at,
        max(enqueued_at) FILTER (event_type = 'POLICYHOLDER_JOINED') AS policyholder_joined_at,
        max(enqueued_at) FILTER (event_type = 'PROJECT_AUTO_XA_LINKING_UNSUCCESSFUL')
            AS xa_autolink_fail_at
    FROM platform_event_ingest
    WHERE event_type IN (
        'PROJECT_MFN_ADDED', 'POLICYHOLDER_INVITED', 'POLICYHOLDER_JOINED',
        'PROJECT_AUTO_XA_LINKING_UNSUCCESSFUL'
    )
    GROUP BY project_id
)
SELECT
    project_id, project_number, status, primary_email,
    coalesce(new_file_name, master_file_name) AS master_file_name,
    policyholder_invited_at, policyholder_joined_at,
    CASE WHEN xa_autolink_fail_at IS NOT NULL THEN true END AS xa_autolink_fail,
    xa_autolink_fail_at
FROM project_table_upsert FULL JOIN updates USING (project_id)
