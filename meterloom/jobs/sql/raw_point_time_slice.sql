-- The stored values of catalogued points from 29 March up to 5 April.
WITH decoded AS (
    SELECT user_id, row_key,
        regexp_extract(row_key, '(?s)^([^~]*)~(.*)~([0-9]+(?:\.[0-9]+)?)$',
            ['building', 'point', 'stamp']) AS parts,
        max(cell_value) FILTER (cf = 'v' AND qualifier = 'value') AS raw_value
    FROM ${raw_store_upsert}
    WHERE collection = 'point_data'
    GROUP BY user_id, row_key
)
SELECT user_id, row_key, parts.building AS building_id, parts.point AS point_name,
    timezone('UTC', make_timestamp(
        (TRY_CAST(parts.stamp AS DECIMAL(17, 6))::DECIMAL(30, 6) * 1000000)::BIGINT)) AS read_at,
    raw_value
FROM decoded
SEMI JOIN device_points d ON d.building_id = parts.building AND d.point_name = parts.point
WHERE read_at >= TIMESTAMPTZ '2022-03-29 00:00:00+00'
    AND read_at < TIMESTAMPTZ '2022-04-05 00:00:00+00'
