-- The readable lines of all landed run logs.
SELECT file_id, line_no, doc ->> 'log_id' AS log_id, doc ->> 'time' AS logged,
    doc ->> 'log_type' AS log_type, doc ->> 'message' AS message,
    doc ->> 'device' AS device, doc ->> 'frequency' AS frequency
FROM (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM (
        SELECT file_id, line_no, try(decode(escaped::BLOB)) AS line
        FROM (
            SELECT file_id, unnest(lines) AS escaped, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT *, string_split(body::VARCHAR, '\x0A') AS lines FROM landed_files)
            WHERE kind = 'run_log'
        )
    )
)
WHERE log_id IS NOT NULL AND logged IS NOT NULL AND message IS NOT NULL
