-- The last copy of each certificate page, with its version and whether it is read.
WITH pages AS (
    SELECT user_id, batch_no, page_no, landed_at, json_extract(doc, '$[*]') AS records,
        CASE WHEN json_type(doc) IS DISTINCT FROM 'ARRAY' THEN 'unreadable'
             WHEN json_array_length(doc) = 0 THEN 'empty'
             WHEN list_has_all(['OBJECT'], json_type(doc, '$[*]')) THEN 'filled'
             ELSE 'unreadable' END AS status
    FROM ${landed_documents}
    WHERE kind = 'certificate_page' AND batch_no IS NOT NULL AND page_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, batch_no, page_no ORDER BY file_id DESC) = 1
)
SELECT *,
    dense_rank() OVER (PARTITION BY user_id ORDER BY batch_no)::INTEGER AS version_no,
    page_no >= 0 AND page_no::BIGINT + 1 = count(*) FILTER (status = 'filled' AND page_no >= 0)
        OVER (PARTITION BY user_id, batch_no ORDER BY page_no) AS is_read
FROM pages
