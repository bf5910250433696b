-- The certificates that differ between successive versions.
WITH cells AS (SELECT * FROM ${certificate_cells} WHERE num_cas <> ''),
compared AS (
    SELECT user_id, version_no, num_cas, qualifier,
        earlier.cell_value AS old_value, later.cell_value AS new_value
    FROM cells later
    FULL JOIN (SELECT * REPLACE (version_no + 1 AS version_no) FROM cells) earlier
        USING (user_id, version_no, num_cas, qualifier)
)
SELECT user_id, version_no, num_cas,
    CASE WHEN count(old_value) = 0 THEN 'added'
         WHEN count(new_value) = 0 THEN 'removed' ELSE 'changed' END AS change_type,
    list(qualifier ORDER BY qualifier) FILTER (old_value IS DISTINCT FROM new_value) AS qualifiers
FROM compared
SEMI JOIN ${certificate_pages} pages USING (user_id, version_no)
WHERE version_no >= 2
GROUP BY user_id, version_no, num_cas
HAVING bool_or(old_value IS DISTINCT FROM new_value)
