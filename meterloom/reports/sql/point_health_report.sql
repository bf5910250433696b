-- The failures, reads and status of every catalogued point.
WITH attempts AS (
    SELECT building_id, attempt.device_name AS point_name, count(*) AS tried,
        count(*) FILTER (NOT attempt.successful) AS failed
    FROM (SELECT building_id, unnest(devices_logs) AS attempt FROM poll_log)
    GROUP BY ALL
), reads AS (
    SELECT building_id, point_name, count(DISTINCT epoch_s) AS times,
        count(DISTINCT raw_value) AS texts, max(epoch_s) AS last_epoch_s
    FROM point_readings
    WHERE raw_value IS NOT NULL
    GROUP BY ALL
)
SELECT building_id, point_name, coalesce(tried, 0) AS n_attempts, coalesce(failed, 0) AS n_failed,
    coalesce(times, 0) AS n_reads, coalesce(texts, 0) AS n_distinct_values, last_epoch_s,
    CASE WHEN n_reads = 0 THEN 'silent'
         WHEN n_reads >= 20 AND n_distinct_values = 1 THEN 'stuck' ELSE 'live' END AS status
FROM (SELECT DISTINCT building_id, point_name FROM device_points WHERE point_name IS NOT NULL)
LEFT JOIN attempts USING (building_id, point_name)
LEFT JOIN reads USING (building_id, point_name)
