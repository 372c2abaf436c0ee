SELECT
    assignment_id, group_no, answer_no, group_name, question_text,
    answer.control_id AS control_id, answer.answer_type AS answer_type,
    CASE
        WHEN contains(subject, 'island') THEN 'Island Cabinets'
        WHEN contains(subject, 'lower') THEN 'Lower Cabinets'
        WHEN contains(subject, 'upper') THEN 'Upper Cabinets'
        WHEN contains(subject, 'full height') OR contains(subject, 'pantry')
            THEN 'Full Height / Pantry'
        WHEN contains(subject, 'countertop') THEN 'Countertops'
        ELSE 'General'
    END AS topic,
    CASE WHEN says_yes THEN true WHEN words = 'no' OR starts_with(words, 'there is no') THEN false
        END
        AS bool_value,
    CASE WHEN bool_value IS NULL THEN written END AS text_value,
    number_value,
    CASE answer.answer_type WHEN 'image' THEN coalesce(answer.media_ids, []) END AS media_ids
FROM (SELECT *, lower(concat(group_name, ' ', question_text)) AS subject FROM raw_answers)
