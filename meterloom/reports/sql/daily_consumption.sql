-- Each supply's use per local day.
SELECT cups, local_day, sum(kwh) AS kwh, count(*) AS n_hours,
    count(*) FILTER (obtain_method = 'Estimada') AS n_estimated,
    ((epoch(timezone('Europe/Madrid', (local_day + 1)::TIMESTAMP))
        - epoch(timezone('Europe/Madrid', local_day::TIMESTAMP))) / 3600)::INTEGER
        AS expected_hours,
    n_hours = expected_hours AS is_complete
FROM ${usable_readings}
WHERE data_type = 'data_1h'
GROUP BY cups, local_day
