-- Log records with the name and the lower-cased text of their exception.
SELECT
    file_path, line_no, field(doc, 'logger') AS logger,
    field(doc, 'exception.type') AS error_name,
    lower(field(doc, 'exception.message')) AS error_text,
    lower(concat_ws('|', error_name, error_text)) AS both_texts,
    as_integer(field(doc, 'http_status')) AS status
FROM log_documents
