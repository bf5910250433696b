-- The chunk state after weekly repairs, played one by one until none has anything to fetch.
WITH RECURSIVE chunks AS (
    SELECT *
    FROM ${counted_chunks}
    LEFT JOIN (
        SELECT cups, data_type, chunk_key, list(epoch(first_landed_at)) AS landings
        FROM ${chunk_instants}
        GROUP BY ALL
    ) USING (cups, data_type, chunk_key)
), runs AS (
    SELECT cups, data_type, chunk_key, 0 AS n_attempts, n_values, total, retries,
        is_served, coalesce(landings, []) AS landings
    FROM chunks
    UNION ALL
    SELECT cups, data_type, chunk_key, n_attempts + 1,
        len([landed FOR landed IN landings
             IF landed < epoch(DATE '2022-02-28' + 7 * (n_attempts + 1))]),
        total, retries - 1, is_served, landings
    FROM runs
    WHERE is_served AND n_values < total AND retries > 0
)
SELECT * EXCLUDE (is_served, landings), coalesce(n_values >= total, false) AS is_complete
FROM runs
QUALIFY row_number() OVER (PARTITION BY cups, data_type, chunk_key ORDER BY n_attempts DESC) = 1
