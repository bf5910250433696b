-- The names that occur once in a building's exports and catalogue together.
WITH exported AS (SELECT * FROM ${controller_export_parse} WHERE building_id IS NOT NULL)
SELECT *
FROM (
    SELECT building_id, point_name, 'export' AS found_in FROM exported
    UNION ALL
    SELECT building_id, point_name, 'catalogue'
    FROM device_points SEMI JOIN exported USING (building_id)
)
QUALIFY count(*) OVER (PARTITION BY building_id, point_name) = 1
