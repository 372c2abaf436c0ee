SELECT
    event.assignment_id, event_id, project_id, task_id, task_name, task_status,
    task.form_id AS form_id, task.form_response_id AS form_response_id,
    task.assignor_email AS assignor_email,
    iso_time(task.date_assigned) AS date_assigned, iso_time(task.date_completed) AS date_completed,
    external_link.first_name AS customer_first_name, external_link.last_name AS customer_last_name,
    external_link.email AS customer_email, external_link.phone AS customer_phone,
    min(enqueued_at) OVER (PARTITION BY event.assignment_id) AS created_at,
    enqueued_at AS updated_at
FROM whole_task_events AS event
LEFT JOIN current_tasks AS document
    ON document.assignment_id = event.assignment_id AND task_status = 'COMPLETED'
WHERE task_id IN ('27019', '1234')
    AND (task_status IN ('ASSIGNED', 'IN_PROGRESS') OR fetch_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY event.assignment_id ORDER BY enqueued_at DESC, message_id DESC
) = 1
