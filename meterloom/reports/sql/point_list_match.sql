-- Listed points paired with catalogue points by building, type and id.
SELECT file_id, record_no, point_id, building_id, object_type, object_id,
    l.point_name AS listed_name, d.point_name AS catalogue_name,
    l.point_name IS NOT DISTINCT FROM d.point_name AS same_name
FROM ${point_list_load} l
JOIN device_points d USING (building_id, object_type, object_id)
WHERE object_type NOT IN ('file', 'device')
