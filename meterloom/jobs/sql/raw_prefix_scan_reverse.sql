-- Each user's last five supplies whose key starts with '1'.
SELECT user_id, dense_rank() OVER (PARTITION BY user_id ORDER BY row_key DESC)::INTEGER AS scan_no,
    row_key, cf, qualifier, cell_value
FROM ${raw_store_upsert}
WHERE collection = 'supplies' AND starts_with(row_key, '1')
QUALIFY scan_no <= 5
