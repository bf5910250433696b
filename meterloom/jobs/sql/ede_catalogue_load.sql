-- The objects of a known type in all engineering files.
SELECT file_id, record_no, building_id, building_name,
    fields[list_position(header, '#keyname')] AS point_name, object_type,
    TRY_CAST(regexp_extract(fields[list_position(header, 'object-instance')], '^[0-9]+$')
        AS BIGINT) AS object_id,
    fields[list_position(header, 'description')] AS description
FROM ${delimited_records}
JOIN (
    VALUES ('0', 'analogInput'), ('1', 'analogOutput'), ('2', 'analogValue'),
        ('3', 'binaryInput'), ('4', 'binaryOutput'), ('5', 'binaryValue'),
        ('13', 'multiStateInput'), ('14', 'multiStateOutput'), ('19', 'multiStateValue')
) known (code, object_type) ON code = fields[list_position(header, 'object-type')]
WHERE kind = 'ede'
    AND list_has_all(header, ['#keyname', 'object-type', 'object-instance', 'description'])
