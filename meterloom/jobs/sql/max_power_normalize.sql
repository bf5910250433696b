-- The time and power of each tariff period in the last peaks delivered for a month.
WITH readings AS (
    SELECT meter_id AS cups, epoch_s,
        [[peak FOR peak IN peaks IF peak.period_no = number][-1] FOR number IN range(1, 7)] AS kept
    FROM ${timed_readings}
    WHERE provider = 'distributor' AND data_type = 'max_power'
    QUALIFY row_number() OVER (PARTITION BY meter_id, epoch_s ORDER BY reading_id DESC) = 1
), periods AS (
    SELECT cups, epoch_s,
        [floor(epoch(peak.peak_at))::BIGINT FOR peak IN kept] AS times,
        [CASE WHEN peak.peak_at IS NOT NULL AND NOT isnan(peak.max_kw) THEN peak.max_kw END
         FOR peak IN kept] AS powers
    FROM readings
)
SELECT cups, epoch_s,
    times[1] AS datetime_period_1, powers[1] AS max_power_period_1,
    times[2] AS datetime_period_2, powers[2] AS max_power_period_2,
    times[3] AS datetime_period_3, powers[3] AS max_power_period_3,
    times[4] AS datetime_period_4, powers[4] AS max_power_period_4,
    times[5] AS datetime_period_5, powers[5] AS max_power_period_5,
    times[6] AS datetime_period_6, powers[6] AS max_power_period_6
FROM periods
