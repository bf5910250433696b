-- The lines of all work lists, read by position.
SELECT file_id, line_no, nullif(fields[1], '') AS username, nullif(fields[2], '') AS user_id,
    nullif(fields[3], '') AS namespace,
    (username || user_id || namespace) IS NOT NULL AS is_complete
FROM (
    SELECT file_id, line_no, string_split(line, chr(9)) AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
        FROM (
            SELECT file_id, regexp_split_to_array(try(decode(body)), '\r?\n') AS lines
            FROM landed_files
            WHERE kind = 'work_list'
        )
    )
    WHERE line <> ''
)
