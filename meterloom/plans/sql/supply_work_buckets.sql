-- The work unit of every listing.
SELECT listing_id, account, cups,
    row_number() OVER (PARTITION BY account ORDER BY listing_id) - 1 AS position_no,
    (position_no + 3) // 4 AS bucket_no, account || '~' || bucket_no AS work_key
FROM supplies
