-- Every chunk with its landed instants, and whether a gather may fetch it at all.
SELECT c.*, coalesce(n, 0) AS n_landed,
    data_type IN ('data_1h', 'data_15m', 'max_power')
        AND cups IN (SELECT cups FROM ${supply_lifetimes} WHERE status <> 'rejected') AS is_served
FROM ${chunk_state_merge} c
LEFT JOIN (SELECT cups, data_type, chunk_key, count(*) AS n FROM ${chunk_instants} GROUP BY ALL)
    USING (cups, data_type, chunk_key)
