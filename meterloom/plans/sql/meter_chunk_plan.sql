-- The chunks of every lifetime, stepped through one by one.
WITH RECURSIVE series AS (
    SELECT *, unnest(['data_1h', 'data_15m', 'max_power']) AS data_type,
        unnest([INTERVAL 2 MONTHS, INTERVAL 15 DAYS, INTERVAL 6 MONTHS]) AS step,
        CASE WHEN status = 'finished' THEN date_end END AS cap
    FROM ${supply_lifetimes}
), chunks AS (
    SELECT cups, data_type, step, cap, date_end, 0 AS chunk_no, date_ini AS chunk_ini,
        least((date_ini + step)::DATE, cap) AS chunk_end
    FROM series
    WHERE date_ini < date_end
    UNION ALL
    SELECT cups, data_type, step, cap, date_end, chunk_no + 1, chunk_end + 1,
        least((chunk_end + 1 + step)::DATE, cap)
    FROM chunks
    WHERE chunk_end + 1 < date_end
), measured AS (
    SELECT *, (chunk_ini - INTERVAL 1 MONTH)::DATE AS month_before,
        24 + floor((epoch(timezone('Europe/Madrid', chunk_end::TIMESTAMP))
            - epoch(timezone('Europe/Madrid', chunk_ini::TIMESTAMP))) / 3600)::BIGINT AS n_hours
    FROM chunks
)
SELECT cups, data_type, chunk_ini || '~' || chunk_end AS chunk_key, chunk_no, chunk_ini, chunk_end,
    CASE data_type
        WHEN 'data_1h' THEN n_hours
        WHEN 'data_15m' THEN 4 * n_hours
        ELSE list_max([m FOR m IN range(9) IF month_before + to_months(m::INTEGER) <= chunk_end])
    END AS total
FROM measured
