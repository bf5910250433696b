-- The air temperature points, each with its latest value.
SELECT point_id, building_id, point_name, object_type, object_id, last_epoch_s, latest_value
FROM device_points
LEFT JOIN (
    SELECT building_id, point_name, epoch_s AS last_epoch_s, raw_value AS latest_value
    FROM point_readings
    WHERE raw_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY building_id, point_name ORDER BY epoch_s DESC, raw_value DESC) = 1
) USING (building_id, point_name)
WHERE regexp_matches(point_name, 'Temp(Ambient|Fora)|T_(zona|ext)')
