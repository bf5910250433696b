-- The cells of every polled value, by row key.
SELECT building_id || '~' || coalesce(point_name, '') || '~' || printf('%.6f', epoch_s) AS row_key,
    max(raw_value) AS v_value, max(object_type) AS info_type,
    max(description) AS info_description, max(object_id::VARCHAR) AS info_object_id
FROM point_readings
WHERE raw_value IS NOT NULL
GROUP BY 1
