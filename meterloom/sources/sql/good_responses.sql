-- The responses with status 200 whose body is a complete JSON array of objects.
SELECT * EXCLUDE (doc), json_extract(doc, '$[*]') AS records
FROM (SELECT * EXCLUDE (body), try_cast(body AS JSON) AS doc FROM service_responses)
WHERE status = 200 AND json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
