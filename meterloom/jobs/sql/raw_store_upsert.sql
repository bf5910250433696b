-- The last write to every cell.
SELECT user_id, collection, row_key, cf, qualifier, cell_value, write_seq, written_at
FROM raw_cells
QUALIFY row_number() OVER (
    PARTITION BY user_id, collection, row_key, cf, qualifier ORDER BY write_seq DESC) = 1
