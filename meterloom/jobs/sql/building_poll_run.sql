-- Every poll of a pollable building, with the points that failed in it.
WITH polls AS (
    SELECT building_id, round_at, count(point_name) > 0 AS successful
    FROM point_readings
    WHERE building_id IN (SELECT building_id FROM ${agent_network_config})
    GROUP BY ALL
), attempts AS (
    SELECT polls.*, d.point_id, d.building_name, successful AND NOT EXISTS (
        SELECT 1 FROM point_readings r
        WHERE r.building_id = polls.building_id AND r.round_at = polls.round_at
            AND r.object_type = d.object_type AND r.object_id = d.object_id
            AND r.raw_value IS NOT NULL) AS failed
    FROM polls JOIN device_points d USING (building_id)
)
SELECT building_id, round_at, arg_min(building_name, point_id) AS building_name, successful,
    count(*) FILTER (successful) AS n_points, count(*) FILTER (failed) AS n_failed,
    coalesce(list(point_id ORDER BY point_id) FILTER (failed), []) AS failed_points
FROM attempts
GROUP BY building_id, round_at, successful
