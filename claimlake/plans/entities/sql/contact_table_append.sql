WITH members AS (
    SELECT *, unnest(team_members) AS member, generate_subscripts(team_members, 1) AS place
    FROM project_documents
    WHERE http_status = 200
), contacts AS (
    SELECT
        'customer' AS origin, fetch_id, 0 AS position, flat.fetched_at, flat.project_id,
        primary_email AS contact_email, 'POLICYHOLDER' AS contact_type,
        customer_first_name AS first_name, customer_last_name AS last_name,
        primary_phone AS phone_number,
        as_integer(project.customer.phones[1].phone_country_code) AS phone_country_code,
        true AS is_primary_contact, NULL AS master_file_name, NULL AS task_assignment_id
    FROM project_rows AS flat JOIN project_documents USING (fetch_id)
    UNION ALL
    SELECT
        'team', fetch_id, place::INTEGER, fetched_at, project_id, clean(member.user_name),
        'CLAIM_REP', NULL, NULL, NULL, NULL, coalesce(as_flag(member.primary_contact), false),
        clean(member.mfn), NULL
    FROM members
    UNION ALL
    SELECT
        'link', fetch_id, 0, fetched_at, clean(task.project_id), clean(external_link.email),
        'POLICYHOLDER', clean(external_link.first_name), clean(external_link.last_name),
        clean(external_link.phone), as_integer(external_link.phone_country_code), false,
        NULL, assignment_id
    FROM task_documents
    WHERE http_status = 200
)
SELECT * FROM contacts WHERE contact_email IS NOT NULL AND project_id IS NOT NULL
