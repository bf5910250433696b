-- The metadata of every version.
WITH pages AS ${certificate_pages},
versions AS (
    SELECT user_id, version_no, batch_no, count(*) FILTER (is_read) AS n_pages,
        max(landed_at) FILTER (is_read) AS imported_at
    FROM pages
    GROUP BY ALL
), counts AS (
    SELECT user_id, version_no, count(*) AS n_records, count(DISTINCT num_cas) AS n_keys
    FROM ${certificate_records}
    GROUP BY ALL
)
SELECT v.user_id, v.version_no, v.batch_no, n_pages, coalesce(n_records, 0) AS n_inserted,
    coalesce(n_keys, 0) AS n_certificates, coalesce(p.status, 'missing') AS stop_reason,
    imported_at, v.version_no = max(v.version_no) OVER (PARTITION BY v.user_id) AS is_current
FROM versions v
LEFT JOIN counts c ON c.user_id = v.user_id AND c.version_no = v.version_no
LEFT JOIN pages p ON p.user_id = v.user_id AND p.version_no = v.version_no AND p.page_no = n_pages
