-- The landed files with their body as JSON; null where it is not complete JSON.
SELECT * EXCLUDE (text), CASE WHEN json_valid(text) THEN text::JSON END AS doc
FROM (SELECT * EXCLUDE (body), try(decode(body)) AS text FROM landed_files)
