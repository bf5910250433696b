-- The exact number of points that answered per hour, per day and overall.
SELECT CASE grouping(hour, day) WHEN 0 THEN 'hour' WHEN 2 THEN 'day' ELSE 'all' END AS grain,
    coalesce(hour, min(first_day)) AS start_s, count(*) AS n_rows,
    count(DISTINCT (building_id, point_name)) AS n_points
FROM (
    SELECT *, floor(epoch(round_at) / 3600)::BIGINT * 3600 AS hour, hour // 86400 * 86400 AS day,
        day AS first_day
    FROM point_readings
    WHERE point_name IS NOT NULL AND raw_value IS NOT NULL
)
GROUP BY ROLLUP (day, hour)
ORDER BY grain, start_s
