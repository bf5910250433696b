-- The values landed since 15 March that are new or differ from those landed before.
WITH sides AS (
    SELECT provider, meter_id, data_type, measured_at, kwh,
        landed_at < TIMESTAMPTZ '2022-03-15 00:00:00+00' AS is_stored
    FROM ${timed_readings}
    WHERE data_type <> 'max_power'
    QUALIFY row_number() OVER (
        PARTITION BY provider, meter_id, data_type, measured_at, is_stored
        ORDER BY reading_id DESC) = 1
)
SELECT provider, meter_id, data_type, measured_at,
    CASE WHEN s.is_stored THEN 'update' ELSE 'insert' END AS change_type,
    s.kwh AS old_kwh, d.kwh AS new_kwh
FROM (SELECT * FROM sides WHERE NOT is_stored) d
LEFT JOIN (SELECT * FROM sides WHERE is_stored) s USING (provider, meter_id, data_type, measured_at)
WHERE s.is_stored IS NULL OR s.kwh IS DISTINCT FROM d.kwh
