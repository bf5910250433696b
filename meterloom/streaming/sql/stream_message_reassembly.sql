-- The parts of each send that have and have not reached a topic.
WITH sends AS (
    SELECT topic, log_id, collection_type, n_expected,
        list(DISTINCT part_no) AS received, count(*) AS n_messages
    FROM (
        SELECT *, TRY_CAST(split_part(message_part, '/', 1) AS INTEGER) AS part_no,
            TRY_CAST(split_part(message_part, '/', 2) AS INTEGER) AS n_expected
        FROM ${numbered_messages}
        WHERE regexp_full_match(message_part, '[0-9]{1,6}/[0-9]{1,6}')
    )
    WHERE part_no BETWEEN 1 AND n_expected
    GROUP BY ALL
)
SELECT topic, log_id, collection_type, n_expected, len(received)::INTEGER AS n_received,
    n_messages - len(received) AS n_resent,
    [n::INTEGER FOR n IN generate_series(1, n_expected) IF NOT list_contains(received, n)]
        AS missing,
    len(missing) = 0 AS is_complete
FROM sends
