-- The chosen session of each good video listing, before any merge.
WITH chosen AS (
    SELECT * FROM listed_items
    WHERE listing_kind = 'video'
    QUALIFY row_number() OVER (
        PARTITION BY fetch_id ORDER BY field(item, 'claimId') IS DISTINCT FROM project_id, place
    ) = 1
)
SELECT
    fetched_at, fetch_id,
    as_integer(coalesce(field(item, 'videoCollaborationId'), field(item, 'id')))
        AS video_collaboration_id,
    as_integer(field(item, 'claimId')) AS claim_id,
    clean(field(item, 'claimNumber')) AS claim_number,
    clean(field(item, 'claimRepFirstName')) AS claim_rep_first_name,
    clean(field(item, 'claimRepLastName')) AS claim_rep_last_name,
    coalesce(
        clean(field(item, 'claimRepFullName')),
        nullif(concat_ws(' ', claim_rep_first_name, claim_rep_last_name), '')
    ) AS claim_rep_full_name,
    as_integer(field(item, 'numberOfVideos')) AS number_of_videos,
    as_integer(field(item, 'numberOfPhotos')) AS number_of_photos,
    as_integer(field(item, 'sessionCount')) AS session_count,
    number_text(field(item, 'totalTimeSeconds')) AS total_time_seconds,
    time_text(field(item, 'createdDate')) AS created_date
FROM chosen
WHERE video_collaboration_id IS NOT NULL
