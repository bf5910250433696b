-- The usable records of all point lists.
WITH records AS (
    SELECT file_id, record_no, building_id, building_name,
        fields[list_position(header, 'BACnet Name')] AS point_name,
        array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
            fields[list_position(header, 'BACnet Type')], '\pL+|\p{Nd}+')], '') AS titled,
        fields[list_position(header, 'Object ID')] AS id_text,
        fields[list_position(header, 'Description')] AS description
    FROM ${delimited_records}
    WHERE kind = 'point_list'
        AND list_has_all(header, ['BACnet Name', 'BACnet Type', 'Object ID', 'Description'])
)
SELECT file_id, record_no, building_id, building_name, point_name,
    lower(titled[1]) || titled[2:] AS object_type,
    TRY_CAST(regexp_extract(id_text, '([0-9]+)[ )]*$', 1) AS BIGINT) AS object_id, description
FROM records
WHERE titled <> '' AND object_id IS NOT NULL
    AND regexp_full_match(id_text, ' *([0-9]+|\([^,]*, *[0-9]+ *\)) *')
