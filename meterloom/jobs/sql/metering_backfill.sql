-- The measurements in all windows from 1 October 2021 on.
WITH RECURSIVE windows AS (
    SELECT device, frequency, span, TIMESTAMP '2021-10-01' AS since FROM ${platform_series}
    UNION ALL
    SELECT device, frequency, span, since + span + INTERVAL 1 DAY
    FROM windows
    WHERE since + span + INTERVAL 1 DAY < TIMESTAMP '2022-04-10'
)
SELECT device, frequency, epoch_s AS measurement_start,
    floor(epoch(timezone('UTC', measured_at) + CASE frequency
        WHEN 'data_1h' THEN INTERVAL 1 HOUR
        WHEN 'data_daily' THEN INTERVAL 1 DAY
        ELSE INTERVAL 1 MONTH END))::BIGINT AS measurement_end,
    device || '~' || epoch_s AS row_key, kwh
FROM windows
JOIN ${timed_readings} ON provider = 'platform' AND meter_id = device AND data_type = frequency
    AND timezone('UTC', measured_at) >= since
    AND timezone('UTC', measured_at) < since + span + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY device, frequency, epoch_s ORDER BY reading_id DESC) = 1
