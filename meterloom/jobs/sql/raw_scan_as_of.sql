-- The supplies that had tariff T2 or T3 when 2022 began, as they stood then.
SELECT user_id, row_key, cf, qualifier, cell_value, written_at
FROM (
    SELECT * FROM raw_cells
    WHERE collection = 'supplies' AND written_at < TIMESTAMPTZ '2022-01-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY user_id, row_key, cf, qualifier ORDER BY write_seq DESC) = 1
)
QUALIFY bool_or(cf = 'info' AND qualifier = 'tarifa' AND cell_value IN ('T2', 'T3'))
    OVER (PARTITION BY user_id, row_key)
