-- The current fields of the platform's inventory records, their id among them.
WITH named AS (
    SELECT *, regexp_replace(cf || ':' || qualifier, '^info:', '') AS field_name
    FROM raw_cells
    WHERE collection IN ('entities', 'buildings', 'supplies', 'solarpv')
)
SELECT user_id, collection, row_key, field_name, arg_max(cell_value, write_seq) AS field_value
FROM named
WHERE field_name <> 'id'
GROUP BY ALL
UNION
SELECT user_id, collection, row_key, 'id', row_key FROM named
