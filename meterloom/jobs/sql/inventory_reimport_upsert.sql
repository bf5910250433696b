-- The last value that any upload gave to each cell of a user's buildings.
WITH texts AS (
    SELECT file_id, row_no, user_id, coalesce(num_ens_inventari, '') AS row_key,
        to_json(tipus_us)::VARCHAR AS tipus_us,
        COLUMNS(* EXCLUDE (file_id, row_no, user_id, num_ens_inventari, tipus_us))::VARCHAR
    FROM ${inventory_import}
), cells AS (
    UNPIVOT texts ON COLUMNS(* EXCLUDE (file_id, row_no, user_id, row_key))
    INTO NAME qualifier VALUE cell_value
)
SELECT user_id, row_key, qualifier, cell_value, file_id
FROM cells
QUALIFY row_number() OVER (
    PARTITION BY user_id, row_key, qualifier ORDER BY file_id DESC, row_no DESC) = 1
