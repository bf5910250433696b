-- Each station's mean temperature and heating degrees per local day.
SELECT station_id, timezone('Europe/Madrid', observed_at)::DATE AS local_day, count(*) AS n_hours,
    avg(temperature) AS mean_temperature,
    CASE WHEN n_hours >= 20 THEN greatest(18 - mean_temperature, 0) END AS heating_degrees
FROM (
    SELECT station_id, observed_at, avg(DISTINCT temperature) AS temperature
    FROM weather_obs
    WHERE isfinite(temperature)
    GROUP BY ALL
)
GROUP BY 1, 2
