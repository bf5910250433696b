-- The messages that all readings make, on both topics.
WITH messages AS (
    SELECT provider, data_type, message_no,
        message_no || '/' || max(message_no) OVER (PARTITION BY provider, data_type)
            AS message_part,
        count(*)::INTEGER AS n_records,
        min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id
    FROM (
        SELECT *,
            (row_number() OVER (PARTITION BY provider, data_type ORDER BY reading_id) + 999) // 1000
                AS message_no
        FROM meter_readings
    )
    GROUP BY provider, data_type, message_no
)
SELECT unnest(['store', 'harmonize']) AS topic, * FROM messages
