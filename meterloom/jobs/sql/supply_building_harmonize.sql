-- The fields of every platform supply and of its building.
WITH fields AS ${platform_fields},
supply AS (SELECT * FROM fields WHERE collection = 'supplies'),
building AS (SELECT * FROM fields WHERE collection = 'buildings'),
shared AS (
    SELECT user_id, field_name FROM supply INTERSECT SELECT user_id, field_name FROM building
), combined AS (
    SELECT user_id, row_key AS dev_gem_id, 'supply' AS origin, field_name, field_value
    FROM supply
    WHERE user_id IN (SELECT user_id FROM building)
    UNION ALL
    SELECT s.user_id, s.row_key, 'building', b.field_name, b.field_value
    FROM supply s
    JOIN building b ON s.user_id = b.user_id AND s.field_value = b.row_key
    WHERE s.field_name = 'id_centres_consum'
)
SELECT c.user_id, dev_gem_id, origin,
    c.field_name || CASE WHEN s.field_name IS NULL THEN '' ELSE origin END AS field_name,
    field_value
FROM combined c
LEFT JOIN shared s ON c.user_id = s.user_id AND c.field_name = s.field_name
WHERE c.field_name <> 'id'
