SELECT
    fetch_id, project_id,
    CASE WHEN is_history(fetched_at) THEN project.status END AS status,
    as_integer(project.year_built) AS year_built,
    number_text(project.square_footage)::DOUBLE AS square_footage,
    iso_time(project.date_of_loss) AS date_of_loss,
    NULL::VARCHAR AS coverages,
    CASE WHEN NOT is_history(fetched_at) THEN company_name END AS company_name
FROM project_documents
WHERE http_status = 200
