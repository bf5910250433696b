-- Each supply's mean use at each local hour.
SELECT cups, hour(timezone('Europe/Madrid', measured_at)) AS clock, avg(kwh) AS mean
FROM ${usable_readings}
WHERE data_type = 'data_1h'
GROUP BY ALL
ORDER BY ALL
