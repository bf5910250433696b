-- The readings of each series, once on each topic.
SELECT unnest(['store', 'harmonize']) AS topic, provider, meter_id, data_type,
    count(*) AS n_records, min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id,
    count(*) FILTER (NOT isnan(kwh)) AS n_with_kwh
FROM meter_readings
GROUP BY provider, meter_id, data_type
