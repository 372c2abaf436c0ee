WITH last_answers AS (
    SELECT assignment_id, group_name || ': ' || question_text AS asked, {
        'text': written, 'flag': says_yes, 'whole': try_cast(trunc(number_value) AS INTEGER)
    } AS reply
    FROM raw_answers
    WHERE asked IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY assignment_id, asked ORDER BY group_no DESC, answer_no DESC
    ) = 1
), forms AS (
    SELECT assignment_id, map(list(asked ORDER BY asked), list(reply ORDER BY asked)) AS form
    FROM last_answers
    GROUP BY assignment_id
)
SELECT
    assignment_id,
    form['General: Countertop Linear Feet'].whole AS countertops_lf,
    form['General: Damage Description'].text AS damage_description,
    form['General: Other Details'].text AS additional_notes,
    form['Lower Cabinets: Damaged?'].flag AS lower_cabinets_damaged,
    form['Lower Cabinets: Linear Feet'].whole AS lower_cabinets_lf,
    form['Lower Cabinets: Damaged Boxes'].whole AS num_damaged_lower_boxes,
    form['Lower Cabinets: Detached?'].flag AS lower_cabinets_detached,
    form['Lower Cabinets: Fronts Available?'].text AS lower_face_frames_doors_drawers_available,
    form['Lower Cabinets: Fronts Damaged?'].flag AS lower_face_frames_doors_drawers_damaged,
    form['Lower Cabinets: Finish Damaged?'].flag AS lower_finished_end_panels_damaged,
    form['Lower Cabinets: Panel Damage?'].flag AS lower_end_panel_damage_present,
    form['Lower Cabinets: Counter Type'].text AS lower_counter_type,
    form['Upper Cabinets: Damaged?'].flag AS upper_cabinets_damaged,
    form['Upper Cabinets: Linear Feet'].whole AS upper_cabinets_lf,
    form['Upper Cabinets: Damaged Boxes'].whole AS num_damaged_upper_boxes,
    form['Upper Cabinets: Detached?'].flag AS upper_cabinets_detached,
    form['Upper Cabinets: Fronts Available?'].text AS upper_face_frames_doors_drawers_available,
    form['Upper Cabinets: Fronts Damaged?'].flag AS upper_face_frames_doors_drawers_damaged,
    form['Upper Cabinets: Finish Damaged?'].flag AS upper_finished_end_panels_damaged,
    form['Upper Cabinets: Panel Damage?'].flag AS upper_end_panel_damage_present,
    form['Full Height Cabinets: Damaged?'].flag AS full_height_cabinets_damaged,
    form['Full Height Cabinets: Linear Feet'].whole AS full_height_cabinets_lf,
    form['Full Height Cabinets: Damaged Boxes'].whole AS num_damaged_full_height_boxes,
    form['Full Height Cabinets: Detached?'].flag AS full_height_cabinets_detached,
    form['Full Height Cabinets: Fronts Available?'].text
        AS full_height_face_frames_doors_drawers_available,
    form['Full Height Cabinets: Fronts Damaged?'].flag
        AS full_height_face_frames_doors_drawers_damaged,
    form['Full Height Cabinets: Finish Damaged?'].flag AS full_height_finished_end_panels_damaged,
    form['Island Cabinets: Damaged?'].flag AS island_cabinets_damaged,
    form['Island Cabinets: Linear Feet'].whole AS island_cabinets_lf,
    form['Island Cabinets: Damaged Boxes'].whole AS num_damaged_island_boxes,
    form['Island Cabinets: Detached?'].flag AS island_cabinets_detached,
    form['Island Cabinets: Fronts Available?'].text AS island_face_frames_doors_drawers_available,
    form['Island Cabinets: Fronts Damaged?'].flag AS island_face_frames_doors_drawers_damaged,
    form['Island Cabinets: Finish Damaged?'].flag AS island_finished_end_panels_damaged,
    form['Island Cabinets: Panel Damage?'].flag AS island_end_panel_damage_present,
    form['Island Cabinets: Counter Type'].text AS island_counter_type
FROM cabinet_forms LEFT JOIN forms USING (assignment_id)
