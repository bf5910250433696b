-- The distributor's last consumption reading per series and second.
SELECT meter_id AS cups, data_type, epoch_s, meter_id || '~' || epoch_s AS row_key,
    measured_at, kwh, obtain_method
FROM ${timed_readings}
WHERE provider = 'distributor' AND data_type IN ('data_1h', 'data_15m')
QUALIFY row_number() OVER (PARTITION BY meter_id, data_type, epoch_s ORDER BY reading_id DESC) = 1
