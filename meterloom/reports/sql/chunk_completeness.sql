-- What has landed for every chunk.
SELECT cups, data_type, chunk_key, total, n_landed,
    CASE WHEN total > n_landed THEN total - n_landed WHEN total IS NOT NULL THEN 0 END AS n_missing,
    n_values IS DISTINCT FROM n_landed AS is_stale
FROM ${counted_chunks}
