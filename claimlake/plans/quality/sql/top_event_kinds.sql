SELECT
    (row_number() OVER (ORDER BY count(*) DESC, status_subtype NULLS LAST))::INTEGER AS kind_rank,
    status_subtype,
    count(*) AS event_count,
    count(attachments) AS with_attachments,
    count(*) FILTER (attachments IS NULL) AS without_attachments
FROM estimate_event_table_load
GROUP BY status_subtype
QUALIFY kind_rank <= 10
