-- The cells of each user's highest version.
SELECT cells.*
FROM ${certificate_cells} cells
JOIN (SELECT user_id, max(version_no) AS version_no FROM ${certificate_pages} GROUP BY user_id)
    USING (user_id, version_no)
