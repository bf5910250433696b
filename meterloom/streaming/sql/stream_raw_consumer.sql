-- The last value that the store topic gave to every cell.
WITH envelopes AS (
    SELECT sent_at, partition_no, offset_no, doc ->> 'source' AS source,
        doc ->> 'collection_type' AS collection_type, doc ->> 'user' AS user_id,
        doc ->> '$.row_keys[*]' AS row_keys, json_extract(doc, '$.data[*]') AS records
    FROM ${message_documents}
    WHERE topic = 'store'
), keyed AS (
    SELECT *, array_to_string([coalesce(record[name], '') FOR name IN row_keys], '~') AS row_key
    FROM (
        SELECT * EXCLUDE (records), TRY_CAST(unnest(records) AS MAP(VARCHAR, VARCHAR)) AS record,
            generate_subscripts(records, 1) AS place
        FROM envelopes
        WHERE (source || collection_type || user_id) IS NOT NULL AND len(row_keys) > 0
    )
)
SELECT source, collection_type, user_id, row_key, field.key AS qualifier, field.value AS cell_value
FROM (SELECT *, unnest(map_entries(record)) AS field FROM keyed)
WHERE field.value IS NOT NULL AND NOT list_contains(row_keys, field.key)
QUALIFY row_number() OVER (
    PARTITION BY source, collection_type, user_id, row_key, field.key
    ORDER BY sent_at DESC, partition_no DESC, offset_no DESC, place DESC) = 1
