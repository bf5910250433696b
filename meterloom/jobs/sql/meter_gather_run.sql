-- What a repair leaves in each user's raw tables.
WITH owned AS (
    SELECT DISTINCT user_id, cups
    FROM ${source_root_resolution} JOIN ${supply_lifetimes} ON account = username
    WHERE user_id IS NOT NULL
), stored AS (
    SELECT user_id, 'supplies' AS collection, cups, cups AS row_key FROM owned
    UNION
    SELECT user_id, data_type, cups, cups || '~' || epoch_s
    FROM ${meter_gather_repair} chunks
    JOIN ${chunk_instants} instants USING (cups, data_type, chunk_key)
    JOIN owned USING (cups)
    WHERE fetched
)
SELECT user_id, collection, count(DISTINCT row_key) AS n_rows, count(DISTINCT cups) AS n_supplies,
    min(row_key) AS first_key, max(row_key) AS last_key
FROM stored
GROUP BY ALL
