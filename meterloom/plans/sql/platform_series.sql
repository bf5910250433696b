-- Every platform device and frequency, with its window length and its saved coverage.
SELECT device, frequency, span, min(date_ini) AS saved_from, max(date_end) AS saved_to
FROM (
    SELECT DISTINCT row_key AS device,
        unnest(['data_1h', 'data_daily', 'data_month']) AS frequency,
        unnest([INTERVAL 1 MONTH, INTERVAL 6 MONTHS, INTERVAL 12 MONTHS]) AS span
    FROM raw_cells
    WHERE collection = 'supplies'
)
LEFT JOIN gather_state ON job = 'metering' AND entity_id = device AND data_type = frequency
GROUP BY ALL
