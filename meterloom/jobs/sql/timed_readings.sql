-- The readings that have a time, with its epoch second and local date, and with null for NaN.
SELECT * REPLACE (CASE WHEN NOT isnan(kwh) THEN kwh END AS kwh),
    floor(epoch_us(measured_at)::DECIMAL(30, 0) * 0.000001)::BIGINT AS epoch_s,
    timezone('Europe/Madrid', measured_at)::DATE AS local_day
FROM meter_readings
WHERE measured_at IS NOT NULL
