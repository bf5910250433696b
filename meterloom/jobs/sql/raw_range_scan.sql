-- Three columns of the buildings with keys from '1000' up to '800'.
SELECT user_id, row_key, qualifier, cell_value, written_at
FROM ${raw_store_upsert}
WHERE collection = 'buildings' AND row_key >= '1000' AND row_key < '800'
    AND cf = 'info' AND qualifier IN ('nom', 'codi', 'superficie')
