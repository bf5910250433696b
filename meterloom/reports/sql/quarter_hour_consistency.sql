-- Hourly readings beside the sum of their four quarters.
WITH usable AS ${usable_readings}
SELECT h.cups, h.measured_at AS hour_start, h.kwh AS hourly_kwh, sum(q.kwh) AS quarters_kwh,
    abs(h.kwh - sum(q.kwh)) < 0.015 AS is_consistent
FROM (
    SELECT *, measured_at + to_minutes(unnest([0, 15, 30, 45])) AS quarter_start
    FROM usable
    WHERE data_type = 'data_1h' AND epoch_us(measured_at) % 3600000000 = 0
) h
JOIN usable q ON q.data_type = 'data_15m' AND q.cups = h.cups AND q.measured_at = quarter_start
GROUP BY h.cups, h.measured_at, h.kwh
HAVING count(*) = 4
