-- Every entry of every gateway listing.
SELECT file_id, position_no, user_id,
    entry ->> 'publicId' AS agent_id, entry ->> 'name' AS agent_name
FROM (
    SELECT file_id, user_id, unnest(entries) AS entry,
        generate_subscripts(entries, 1)::INTEGER - 1 AS position_no
    FROM (SELECT *, json_extract(doc, '$.data[*]') AS entries FROM ${landed_documents})
    WHERE kind = 'agent_list'
)
