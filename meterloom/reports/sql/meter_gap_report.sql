-- The runs of empty slots in every series with a fixed step.
WITH slots AS (
    SELECT DISTINCT provider, meter_id, data_type, step, floor(epoch_s / step)::BIGINT AS slot
    FROM ${timed_readings}
    JOIN (VALUES ('data_15m', 900), ('data_1h', 3600), ('data_daily', 86400))
        steps (data_type, step) USING (data_type)
)
SELECT provider, meter_id, data_type, to_timestamp((previous + 1) * step) AS gap_start,
    to_timestamp(slot * step) AS gap_end, slot - previous - 1 AS n_missing
FROM (
    SELECT *, lag(slot) OVER (PARTITION BY provider, meter_id, data_type ORDER BY slot) AS previous
    FROM slots
)
WHERE n_missing > 0
