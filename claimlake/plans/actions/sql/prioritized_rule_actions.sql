WITH matches AS (
    SELECT message_id, 'drop_invalid' AS rule_name, 10 AS priority, 'filter' AS action_type,
        true AS terminated
    FROM task_events
    WHERE project_id IS NULL OR task_status IS NULL
        OR task_status NOT IN ('ASSIGNED', 'IN_PROGRESS', 'COMPLETED')
    UNION
    SELECT message_id, 'notify_mitigation', 20, 'send_email', false FROM task_events
    WHERE event_type = 'CUSTOM_TASK_COMPLETED' AND task_id IN ('25367', '24454')
        AND task_status = 'COMPLETED'
    UNION
    SELECT message_id, 'track_cabinet', 30, 'publish_to_topic', false FROM task_events
    WHERE task_id IN ('27019', '1234')
    UNION
    SELECT message_id, 'hold_open', 40, 'log', true FROM task_events
    WHERE task_status IS DISTINCT FROM 'COMPLETED'
    UNION
    SELECT message_id, 'count_named', 50, 'metric', false FROM task_events
    WHERE task_name IS DISTINCT FROM 'Cabinet Survey'
)
SELECT
    message_id, rule_name, priority, action_type,
    (row_number() OVER (PARTITION BY message_id ORDER BY priority))::INTEGER AS action_no,
    terminated
FROM matches
QUALIFY priority <= coalesce(min(priority) FILTER (terminated) OVER (PARTITION BY message_id),
    priority)
