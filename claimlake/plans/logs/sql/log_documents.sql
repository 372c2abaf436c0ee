-- Distinct log lines that are JSON objects.
SELECT DISTINCT file_path, line_no, as_object(line_text) AS doc FROM log_lines WHERE doc IS NOT NULL
