-- The records of all controller exports, with their values split.
WITH records AS (
    SELECT file_id, record_no, building_id,
        fields[list_position(header, 'TYPE')] AS export_type,
        fields[list_position(header, 'NAME')] AS point_name,
        fields[list_position(header, 'DESCR')] AS descr,
        fields[list_position(header, 'Value')] AS raw_value,
        trim(raw_value, ' ') AS trimmed,
        nullif(regexp_extract(trimmed, '^-?[0-9]+(,[0-9]+)?'), '') AS digits
    FROM ${delimited_records}
    WHERE kind = 'controller_export' AND list_has_all(header, ['TYPE', 'NAME', 'DESCR', 'Value'])
)
SELECT * EXCLUDE (trimmed, digits),
    replace(digits, ',', '.')::DOUBLE AS num_value,
    nullif(trim(substr(trimmed, length(digits) + 1), ' '), '') AS unit,
    CASE trimmed WHEN 'On' THEN true WHEN 'Off' THEN false END AS is_on
FROM records
