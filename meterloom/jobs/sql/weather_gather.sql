-- Each station's mark after sending its observations.
WITH marks AS (
    SELECT station_id, min(date_ini) AS saved_ini, max(date_end) AS saved_end,
        TIMESTAMPTZ '2022-01-01 00:00:00+00' AS first_day
    FROM ${weather_station_list}
    LEFT JOIN gather_state ON job = 'weather' AND entity_id = station_id
    GROUP BY station_id
)
SELECT m.station_id, coalesce(saved_ini, first_day) AS date_ini,
    coalesce(max(observed_at), saved_end) AS date_end,
    count(observed_at) AS n_sent, (count(observed_at) + 999) // 1000 AS n_messages
FROM marks m
LEFT JOIN weather_obs o ON o.station_id = m.station_id
    AND observed_at BETWEEN coalesce(saved_end, first_day) AND TIMESTAMPTZ '2022-04-11 00:00:00+00'
GROUP BY m.station_id, saved_ini, saved_end, first_day
