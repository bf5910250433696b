-- One record per user and building code, from what the four imports leave in empty tables.
WITH platform AS (
    PIVOT ${platform_fields}
    ON field_name IN ('codi', 'nom', 'superficie', 'cups', 'id_centres_consum')
    USING max(field_value) GROUP BY user_id, collection, row_key
), records AS (
    SELECT user_id, trim(row_key, ' ') AS building_code, true AS in_inventory, row_key,
        max(cell_value) FILTER (qualifier = 'espai') AS name,
        (max(cell_value) FILTER (qualifier = 'sup_const_total'))::DOUBLE AS area
    FROM ${inventory_reimport_upsert} GROUP BY user_id, row_key
    UNION ALL
    SELECT user_id, trim(codi, ' '), false, row_key, nom,
        CASE WHEN regexp_full_match(superficie, ' *-?\d+(\.\d+)? *') THEN superficie::DOUBLE END
    FROM platform WHERE collection = 'buildings'
), codes AS (
    SELECT cups, bool_or(is_listed) AS is_listed, translate(trim(cups, ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')[:20] AS code
    FROM (SELECT cups, true AS is_listed FROM supplies UNION ALL SELECT cups, false FROM platform)
    GROUP BY cups
), supplied AS (
    SELECT r.user_id, building_code, list(DISTINCT code ORDER BY code) AS held,
        count(DISTINCT code) FILTER (code IN (SELECT code FROM codes WHERE is_listed)) AS listed
    FROM records r
    JOIN platform p ON p.user_id = r.user_id AND id_centres_consum = r.row_key
    JOIN codes USING (cups)
    WHERE NOT in_inventory AND collection = 'supplies' AND code <> ''
    GROUP BY r.user_id, building_code
), improved AS (
    SELECT user_id, trim(code, ' ') AS building_code, count(*) AS measures
    FROM (
        SELECT user_id, last(building_code ORDER BY file_id, row_no) AS code
        FROM ${measures_import} WHERE building_code IS NOT NULL GROUP BY user_id, id_
    )
    GROUP BY ALL
), buildings AS (
    SELECT user_id, building_code, count(*) FILTER (in_inventory) AS n_inventory,
        count(*) FILTER (NOT in_inventory) AS n_platform,
        last(name ORDER BY in_inventory, row_key) FILTER (name IS NOT NULL) AS building_name,
        last(area ORDER BY in_inventory, row_key) FILTER (area IS NOT NULL) AS area_m2
    FROM records WHERE building_code <> '' GROUP BY ALL
)
SELECT buildings.*, coalesce(held, []) AS cups, coalesce(listed, 0) AS n_listed,
    coalesce(measures, 0) AS n_measures
FROM buildings
LEFT JOIN supplied USING (user_id, building_code)
LEFT JOIN improved USING (user_id, building_code)
