WITH mentions AS (
    SELECT *, unnest(media_ids) AS photo_id, generate_subscripts(media_ids, 1) AS place
    FROM form_answers JOIN cabinet_forms USING (assignment_id)
)
SELECT
    assignment_id, photo_id AS media_id, mentions.project_id, control_id, question_text,
    replace(regexp_replace(lower(question_text), '[ /]', '_', 'g'), '?', '') AS question_key,
    topic AS topic_category,
    place::INTEGER AS display_order,
    clean(field(item, 'fullDownloadLink')) AS url
FROM mentions LEFT JOIN current_media AS media
    ON media.project_id = mentions.project_id AND media.media_id = photo_id::VARCHAR
WHERE photo_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY assignment_id, photo_id ORDER BY group_no DESC, answer_no DESC, place DESC
) = 1
