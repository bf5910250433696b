-- The messages that say which part of which send they are.
SELECT topic, sent_at, doc ->> 'source' AS source, doc ->> '$.logger.log_id' AS log_id,
    doc ->> 'collection_type' AS collection_type, doc ->> 'message_part' AS message_part
FROM ${message_documents}
WHERE (log_id || collection_type || message_part) IS NOT NULL
