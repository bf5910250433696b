-- The report of every platform series after fetching its windows.
WITH fetched AS (
    SELECT device, frequency, count(DISTINCT measured_at) AS n,
        min(measured_at) AS first_at, max(measured_at) AS last_at
    FROM ${metering_request_windows}
    JOIN meter_readings ON provider = 'platform' AND meter_id = device AND data_type = frequency
        AND measured_at >= window_from AND measured_at < window_to + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT device, frequency, coalesce(n, 0) AS n_saved,
    least(saved_from, first_at) AS date_from, greatest(saved_to, last_at) AS date_to,
    CASE WHEN saved_to IS NULL THEN 'can''t find data' END AS error_text,
    TIMESTAMPTZ '2022-04-10 00:00:00+00' AS updated_at
FROM ${platform_series} LEFT JOIN fetched USING (device, frequency)
