-- The distributor's last delivery for each instant, if it is finite and not negative.
SELECT meter_id AS cups, data_type, measured_at, local_day, kwh, obtain_method
FROM ${timed_readings}
WHERE provider = 'distributor'
QUALIFY isfinite(kwh) AND kwh >= 0 AND row_number() OVER (
    PARTITION BY meter_id, data_type, measured_at ORDER BY reading_id DESC) = 1
