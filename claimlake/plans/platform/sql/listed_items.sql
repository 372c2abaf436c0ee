-- The objects in each good listing, with their place in it.
WITH contents AS (
    SELECT *, CASE listing_kind
        WHEN 'media' THEN coalesce(doc -> '$.data', doc -> '$.media', doc)
        ELSE coalesce(doc -> '$.data', doc -> '$.collaborations', doc -> '$.videoCollaboration',
            doc)
    END AS content
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM project_listings WHERE http_status = 200)
), lists AS (
    SELECT *, if(json_type(content) = 'ARRAY', json_extract(content, '$[*]'), [content]) AS items
    FROM contents
), members AS (
    SELECT
        fetch_id, fetched_at, project_id, listing_kind,
        unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM lists
)
SELECT * FROM members WHERE json_type(item) = 'OBJECT'
