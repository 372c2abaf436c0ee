WITH cabinet_answers AS (
    SELECT * FROM form_answers JOIN cabinet_forms USING (assignment_id)
), mentions AS (
    SELECT *, unnest(media_ids) AS photo_id, generate_subscripts(media_ids, 1) AS place
    FROM cabinet_answers
), photos AS (
    SELECT assignment_id, group_no, answer_no, list(
        {'media_id': photo_id, 'url': clean(field(item, 'fullDownloadLink'))} ORDER BY place
    ) AS images
    FROM mentions LEFT JOIN current_media AS media
        ON media.project_id = mentions.project_id AND media.media_id = photo_id::VARCHAR
    WHERE photo_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    assignment_id, topic, project_id, iso_time(task.date_completed) AS date_completed,
    count(*)::INTEGER AS answer_count,
    list({
        'question_text': question_text, 'control_id': control_id, 'answer_type': answer_type,
        'bool_value': bool_value, 'text_value': text_value, 'number_value': number_value,
        'images': CASE answer_type WHEN 'image' THEN coalesce(images, []) END
    } ORDER BY group_no, answer_no) AS answers
FROM cabinet_answers LEFT JOIN photos USING (assignment_id, group_no, answer_no)
GROUP BY 1, 2, 3, 4
