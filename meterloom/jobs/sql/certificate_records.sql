-- The records of the pages that are read.
SELECT *, coalesce(record ->> 'num_cas', '') AS num_cas
FROM (
    SELECT user_id, version_no, page_no, unnest(records) AS record,
        generate_subscripts(records, 1) AS place
    FROM ${certificate_pages}
    WHERE is_read
)
