-- The objects that occur once in a building's point lists and catalogue together.
WITH listed AS (SELECT * FROM ${point_list_load} WHERE building_id IS NOT NULL)
SELECT *
FROM (
    SELECT building_id, object_type, object_id, 'point_list' AS found_in FROM listed
    UNION ALL
    SELECT building_id, object_type, object_id, 'catalogue'
    FROM device_points SEMI JOIN listed USING (building_id)
    WHERE coalesce(object_type NOT IN ('file', 'device'), true)
)
QUALIFY count(*) OVER (PARTITION BY building_id, object_type, object_id) = 1
