-- The distinct stations in use.
SELECT DISTINCT station_id, latitude, longitude FROM ${observed_spaces}
