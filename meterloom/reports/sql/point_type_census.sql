-- The objects, points and types of each building.
SELECT building_id, count(*) AS n_objects, count(*) FILTER (is_point) AS n_points,
    count(DISTINCT (object_type, object_id)) FILTER (is_point) AS n_distinct_points,
    list_sort(list_distinct(list(object_type))) AS object_types
FROM (
    SELECT *, coalesce(object_type NOT IN ('file', 'device'), true) AS is_point FROM device_points
)
GROUP BY building_id
