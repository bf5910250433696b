-- The distinct messages whose payload is a complete JSON object.
SELECT *
FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM (SELECT DISTINCT * FROM topic_messages)
)
WHERE json_type(doc) = 'OBJECT'
