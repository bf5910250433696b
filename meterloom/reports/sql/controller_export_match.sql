-- Exported values paired with catalogue rows by building and name.
SELECT file_id, record_no, point_id, e.building_id, e.point_name, export_type, raw_value,
    object_type, object_id
FROM ${controller_export_parse} e
JOIN device_points d
    ON e.building_id = d.building_id AND e.point_name IS NOT DISTINCT FROM d.point_name
