-- The stored chunks, and after them the planned ones that are not stored.
WITH saved AS (
    SELECT entity_id AS cups, data_type, chunk_key, seq,
        timezone('UTC', date_ini)::DATE AS chunk_ini, timezone('UTC', date_end)::DATE AS chunk_end,
        n_values, total, retries, false AS is_new
    FROM gather_state
    WHERE job = 'meter'
)
SELECT * FROM saved
UNION ALL
SELECT cups, data_type, chunk_key,
    (coalesce(last_seq, -1)
        + row_number() OVER (PARTITION BY cups, data_type ORDER BY chunk_ini))::INTEGER,
    chunk_ini, chunk_end, 0, total, 6, true
FROM (SELECT * FROM ${meter_chunk_plan} planned ANTI JOIN saved USING (cups, data_type, chunk_key))
LEFT JOIN (SELECT cups, data_type, max(seq) AS last_seq FROM saved GROUP BY ALL)
    USING (cups, data_type)
