-- The last address of each link name in every discovery response.
SELECT file_id, user_id, link ->> 'rel' AS rel, link ->> 'href' AS href
FROM (
    SELECT file_id, user_id, unnest(links) AS link, generate_subscripts(links, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.links[*]') AS links FROM ${landed_documents})
    WHERE kind = 'discovery'
)
WHERE rel IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id, rel ORDER BY place DESC) = 1
