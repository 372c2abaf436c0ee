-- The flat row of each good project response, before any merge.
SELECT
    fetched_at, fetch_id, project_id,
    clean(project.project_number) AS project_number,
    clean(project.mfn) AS master_file_name,
    clean(project.secondary_number) AS secondary_number,
    clean(project.status) AS status,
    time_text(project.created_date) AS created_date,
    time_text(project.date_of_loss) AS date_of_loss,
    clean(project.type_of_loss) AS type_of_loss,
    clean(project.cause_of_loss) AS cause_of_loss,
    clean(project.loss_description) AS loss_description,
    clean(project.customer.first_name) AS customer_first_name,
    clean(project.customer.last_name) AS customer_last_name,
    clean(project.address.street1) AS street1,
    clean(project.address.city) AS city,
    clean(project.address.state_province) AS state_province,
    clean(project.address.zip_postcode) AS zip_postcode,
    coalesce(
        clean(list_filter(project.customer.emails,
            lambda email: email.is_primary)[1].email_address),
        clean(project.customer.emails[1].email_address)
    ) AS primary_email,
    clean(project.customer.phones[1].phone_number) AS primary_phone
FROM project_documents
WHERE http_status = 200
