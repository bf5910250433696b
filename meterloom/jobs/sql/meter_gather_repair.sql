-- The chunk state after fetching every incomplete chunk that has retries left.
SELECT cups, data_type, chunk_key, seq, chunk_ini, chunk_end,
    CASE WHEN fetched THEN n_landed ELSE n_values END AS n_values, total,
    retries - fetched::INTEGER AS retries, fetched
FROM (
    SELECT *, coalesce(is_served AND n_values < total AND retries > 0, false) AS fetched
    FROM ${counted_chunks}
)
