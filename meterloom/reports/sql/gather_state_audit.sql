-- The entities without state, and the state without an entity.
WITH known (job, entity_id) AS (
    SELECT 'meter', cups FROM supplies WHERE cups IS NOT NULL
    UNION
    SELECT 'metering', row_key FROM raw_cells WHERE collection = 'supplies'
    UNION
    SELECT 'weather', station_id FROM ${weather_station_list}
), saved AS (
    SELECT job, entity_id FROM gather_state WHERE job IN ('meter', 'metering', 'weather')
)
SELECT *, 'no_state' AS status FROM (SELECT * FROM known EXCEPT SELECT * FROM saved)
UNION ALL
SELECT *, 'entity_gone' FROM (SELECT * FROM saved EXCEPT SELECT * FROM known)
