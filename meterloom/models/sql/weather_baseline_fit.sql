-- The least-squares line of each supply's daily use over heating degrees.
WITH training AS (
    SELECT cups, station_id, kwh, heating_degrees
    FROM (SELECT cups, min(station_id) AS station_id FROM ${observed_spaces} GROUP BY cups)
    JOIN ${daily_consumption} USING (cups)
    JOIN ${station_degree_days} USING (station_id, local_day)
    WHERE is_complete AND heating_degrees IS NOT NULL
), lines AS (
    SELECT cups, count(*) AS n_days, regr_intercept(kwh, heating_degrees) AS base_kwh,
        regr_slope(kwh, heating_degrees) AS kwh_per_degree
    FROM training
    GROUP BY cups
    HAVING n_days >= 14 AND max(heating_degrees) - min(heating_degrees) > 1
)
SELECT cups, station_id, n_days, base_kwh, kwh_per_degree,
    sqrt(avg((kwh - base_kwh - kwh_per_degree * heating_degrees) ** 2)) AS rmse
FROM lines JOIN training USING (cups)
GROUP BY ALL
