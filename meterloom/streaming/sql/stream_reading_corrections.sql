-- The last write to each instant, when only first and changed values are written.
SELECT provider, meter_id, data_type, measured_at, last(kwh ORDER BY reading_id) AS kwh,
    max(reading_id) AS reading_id, count(*) AS n_writes
FROM (
    SELECT * FROM ${timed_readings}
    WHERE data_type <> 'max_power'
    WINDOW in_order AS (PARTITION BY provider, meter_id, data_type, measured_at ORDER BY reading_id)
    QUALIFY row_number() OVER in_order = 1 OR kwh IS DISTINCT FROM lag(kwh) OVER in_order
)
GROUP BY ALL
