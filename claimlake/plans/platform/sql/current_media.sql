-- The last listed item of each project and media id.
SELECT project_id, field(item, 'mediaID') AS media_id, item
FROM listed_items
WHERE listing_kind = 'media' AND media_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY project_id, media_id ORDER BY fetched_at DESC, fetch_id DESC, place DESC
) = 1
