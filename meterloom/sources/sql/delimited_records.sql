-- The records of all delimited files, each with its file's header.
WITH units AS (
    SELECT *, CASE WHEN kind = 'ede' AND octet_length(body) % 2 = 0 THEN
        [('0x' || CASE WHEN is_swapped THEN unit[3:4] || unit[1:2] ELSE unit END)::INTEGER
         FOR unit IN regexp_extract_all(hex(body), '....')] END AS code_units
    FROM (SELECT *, starts_with(hex(body), 'FFFE') AS is_swapped FROM landed_files)
    WHERE kind IN ('point_list', 'controller_export', 'ede')
), wide_texts AS (
    SELECT file_id, string_agg(
        CASE WHEN unit BETWEEN 55296 AND 56319
             THEN try(chr(65536 + (unit - 55296) * 1024 + following - 56320))
             WHEN unit BETWEEN 56320 AND 57343 OR place = 1 THEN ''
             ELSE chr(unit) END, '' ORDER BY place) AS wide_text
    FROM (
        SELECT file_id, unnest(code_units) AS unit, unnest(code_units[2:]) AS following,
            generate_subscripts(code_units, 1) AS place
        FROM units
        WHERE code_units[1] = 65279
    )
    GROUP BY file_id
    HAVING bool_and(
        (unit BETWEEN 55296 AND 56319) = coalesce(following BETWEEN 56320 AND 57343, false))
), files AS (
    SELECT file_id, kind, building_id, building_name,
        CASE WHEN kind = 'ede' THEN ';' ELSE ',' END AS separator,
        CASE WHEN kind = 'ede' THEN regexp_split_to_array(wide_text, '\r?\n')[8:]
             ELSE regexp_split_to_array(
                 regexp_replace(try(decode(body)), '^\x{FEFF}', ''), '\r?\n') END AS all_lines,
        [line FOR line IN all_lines IF line <> ''] AS lines
    FROM units LEFT JOIN wide_texts USING (file_id)
), split AS (
    SELECT file_id, kind, building_id, building_name, record_no,
        [nullif(CASE WHEN starts_with(field, '"')
                     THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                         || regexp_extract(field, '^"(?:[^"]|"")*"?(.*)', 1)
                     ELSE field END, '')
         FOR field IN regexp_extract_all(
             separator || line,
             replace(',((?:"(?:[^"]|"")*)?[^,]*)', ',', separator), 1)] AS fields
    FROM (
        SELECT * EXCLUDE (all_lines, lines), unnest(lines) AS line,
            generate_subscripts(lines, 1)::INTEGER - 1 AS record_no
        FROM files
    )
)
SELECT r.*, h.fields AS header
FROM split r JOIN split h ON r.file_id = h.file_id AND h.record_no = 0
WHERE r.record_no > 0
