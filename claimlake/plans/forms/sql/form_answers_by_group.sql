WITH groups AS (
    SELECT
        assignment_id, coalesce(group_name, '') AS name, count(*) AS answer_count,
        list(json_merge_patch('{}', json_object(
            'question_text', question_text, 'control_id', control_id, 'answer_type', answer_type,
            'bool_value', bool_value, 'text_value', text_value,
            'number_value', CASE
                WHEN isnan(number_value) THEN to_json('NaN')
                WHEN isinf(number_value) THEN to_json(if(number_value > 0, 'Infinity', '-Infinity'))
                ELSE to_json(number_value)
            END,
            'media_ids', media_ids
        )) ORDER BY group_no, answer_no) AS answers
    FROM form_answers
    GROUP BY ALL
)
SELECT
    assignment_id, sum(answer_count)::INTEGER AS answer_count,
    json_group_object(name, answers)::VARCHAR AS answers_json
FROM groups
GROUP BY assignment_id
