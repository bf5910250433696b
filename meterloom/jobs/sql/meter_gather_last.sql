-- The chunk state after fetching each series' current chunk.
SELECT cups, data_type, chunk_key, seq, chunk_ini, chunk_end,
    CASE WHEN fetched THEN n_landed ELSE n_values END AS n_values, total, retries, fetched
FROM (
    SELECT *, coalesce(
        is_served AND DATE '2022-04-11' BETWEEN chunk_ini AND chunk_end
            AND row_number() OVER (
                PARTITION BY cups, data_type ORDER BY seq DESC, chunk_key DESC) = 1,
        false) AS fetched
    FROM ${counted_chunks}
)
