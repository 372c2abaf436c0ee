-- One row per answer of each current task document, with its place in the form.
WITH form_parts AS (
    SELECT assignment_id, unnest(form_groups) AS part, generate_subscripts(form_groups, 1)
        AS group_no
    FROM current_tasks
), answers AS (
    SELECT *, unnest(part.answers) AS answer, generate_subscripts(part.answers, 1) AS answer_no
    FROM form_parts
)
SELECT
    assignment_id, group_no::INTEGER AS group_no, answer_no::INTEGER AS answer_no, answer,
    trimmed(part.name) AS group_name,
    trimmed(answer.question_text) AS question_text,
    CASE answer.answer_type WHEN 'text' THEN answer.text_answer WHEN 'option'
        THEN answer.option_answer END
        AS written,
    lower(trimmed(written)) AS words,
    words = 'yes' OR starts_with(words, 'yes,') AS says_yes,
    CASE answer.answer_type WHEN 'number' THEN answer.number_answer END AS number_value
FROM answers
