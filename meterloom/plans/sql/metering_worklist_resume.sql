-- Each user's first twenty devices after '3000', with every frequency.
SELECT user_id, device, unnest(['data_1h', 'data_daily', 'data_month']) AS frequency, cups
FROM (
    SELECT user_id, row_key AS device,
        arg_max(cell_value, write_seq) FILTER (cf = 'info' AND qualifier = 'cups') AS cups
    FROM raw_cells
    WHERE collection = 'supplies' AND row_key > '3000'
    GROUP BY user_id, row_key
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY row_key) <= 20
)
