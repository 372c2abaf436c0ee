WITH image_types AS (
    SELECT 'overview_photos' AS question_key, 'overview' AS image_type
    UNION ALL
    SELECT
        unnest([section || '_cabinet_box', section || '_face_frames_doors_drawers',
                section || '_cabinet_end_panels']),
        unnest([code || '_overview', code || '_face', code || '_end'])
    FROM (VALUES ('lower', 'low'), ('upper', 'upp'), ('full_height', 'fh'), ('island', 'isl'))
        AS codes(section, code)
), photos AS (
    SELECT assignment_id, list({'image_type': image_type, 'url': url} ORDER BY media_id) AS images
    FROM cabinet_form_attachments JOIN image_types USING (question_key)
    WHERE url IS NOT NULL
    GROUP BY assignment_id
)
SELECT
    assignment_id, project_id AS claim_number, iso_time(task.date_assigned) AS loss_date,
    task.assignor_email AS adjuster_email,
    concat_ws(' ', nullif(external_link.first_name, ''), nullif(external_link.last_name, ''))
        AS insured_name,
    'one_hour' AS service_level, damage_description, countertops_lf, coalesce(images, []) AS images,
    list_transform([
        ('lower', lower_cabinets_damaged, num_damaged_lower_boxes, lower_cabinets_detached,
            lower_cabinets_lf, lower_face_frames_doors_drawers_available),
        ('upper', upper_cabinets_damaged, num_damaged_upper_boxes, upper_cabinets_detached,
            upper_cabinets_lf, upper_face_frames_doors_drawers_available),
        ('full_height', full_height_cabinets_damaged, num_damaged_full_height_boxes,
            full_height_cabinets_detached, full_height_cabinets_lf,
            full_height_face_frames_doors_drawers_available),
        ('island', island_cabinets_damaged, num_damaged_island_boxes, island_cabinets_detached,
            island_cabinets_lf, island_face_frames_doors_drawers_available)
    ], lambda part: {
        'name': part[1], 'damaged': part[2], 'damaged_count': part[3], 'detached': part[4],
        'linear_ft': part[5],
        'fronts_available': if(part[6] IS NULL, 'No', if(as_flag(trimmed(part[6])), 'yes', 'no'))
    }) AS sections
FROM cabinet_forms
JOIN cabinet_form_columns USING (assignment_id)
LEFT JOIN photos USING (assignment_id)
