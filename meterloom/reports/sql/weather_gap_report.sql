-- The runs of unobserved hours of the stations in use.
SELECT station_id, to_timestamp((previous + 1) * 3600) AS gap_start,
    to_timestamp(slot * 3600) AS gap_end, slot - previous - 1 AS n_missing
FROM (
    SELECT station_id, floor(epoch(observed_at) / 3600)::BIGINT AS slot,
        lag(slot) OVER (PARTITION BY station_id ORDER BY observed_at) AS previous
    FROM weather_obs SEMI JOIN ${weather_station_list} stations USING (station_id)
)
WHERE n_missing > 0
