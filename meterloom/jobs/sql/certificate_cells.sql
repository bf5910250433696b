-- The cells of every version.
SELECT user_id, version_no, num_cas, field.key AS qualifier, field.value AS cell_value
FROM (
    SELECT *, unnest(map_entries(record::MAP(VARCHAR, VARCHAR))) AS field
    FROM ${certificate_records}
)
WHERE field.key <> 'num_cas' AND field.value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, version_no, num_cas, field.key ORDER BY page_no DESC, place DESC) = 1
