-- Each building space's supply with the readable stations that observe it.
SELECT *, latitude || '~' || longitude AS station_id
FROM (
    SELECT b.cups,
        round(TRY_CAST(s.latitude AS DECIMAL(38, 20)), 3)::VARCHAR AS latitude,
        round(TRY_CAST(s.longitude AS DECIMAL(38, 20)), 3)::VARCHAR AS longitude
    FROM ${undirected_edges} e
    JOIN graph_elements s ON s.element_id = e.one AND s.kind = 'WeatherStation'
    JOIN graph_elements b ON b.element_id = e.other AND b.kind = 'BuildingSpace'
    WHERE e.kind = 'isObservedBy'
        AND regexp_full_match(s.latitude, '-?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(s.longitude, '-?[0-9]+(\.[0-9]+)?')
)
