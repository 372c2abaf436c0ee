SELECT
    project_id, contact_email, contact_type,
    arg_max(
        COLUMNS([
            'first_name', 'last_name', 'phone_number', 'phone_country_code', 'is_primary_contact',
            'master_file_name', 'task_assignment_id'
        ]),
        (fetched_at, origin, fetch_id, position)
    ),
    count(*) AS row_count, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM contact_table_append
GROUP BY project_id, contact_email, contact_type
