-- Every inventory field, with the message that its record goes out in.
SELECT * EXCLUDE (message_no),
    message_no || '/' || max(message_no) OVER (PARTITION BY user_id, collection) AS message_part
FROM (
    SELECT *,
        (dense_rank() OVER (PARTITION BY user_id, collection ORDER BY row_key) - 1) // 1000 + 1
            AS message_no
    FROM ${platform_fields}
)
