-- The three message logs as one, with the name of each.
SELECT 'estimate' AS source, * FROM estimate_messages
UNION ALL BY NAME
SELECT 'platform' AS source, * FROM platform_messages
UNION ALL BY NAME
SELECT 'failure' AS source, * FROM failure_messages
