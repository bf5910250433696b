-- Daily losses over the landed log and the polls of the catalogue with all files loaded.
WITH catalogue AS (
    SELECT *, [0, point_id] AS seniority FROM device_points
    UNION ALL BY NAME SELECT *, [1, file_id] AS seniority FROM ${point_list_load}
    UNION ALL BY NAME SELECT *, [1, file_id] AS seniority FROM ${ede_catalogue_load}
), polls AS (
    SELECT building_id, round_at, count(point_name) > 0 AS successful
    FROM point_readings
    WHERE building_id IN (SELECT building_id FROM ${agent_network_config})
    GROUP BY ALL
), answered AS (
    SELECT DISTINCT building_id, round_at, object_type, object_id, true AS has_value
    FROM point_readings WHERE raw_value IS NOT NULL
), log AS (
    SELECT first(building_name ORDER BY seniority) AS building_name, round_at AS logged_at,
        successful, count(*) FILTER (successful) AS attempts,
        count(*) FILTER (successful AND has_value IS NULL) AS failures
    FROM polls
    JOIN catalogue USING (building_id)
    LEFT JOIN answered USING (building_id, round_at, object_type, object_id)
    GROUP BY building_id, round_at, successful
    UNION ALL
    SELECT building_name, logged_at, successful, len(devices_logs),
        len(list_filter(devices_logs, lambda entry: NOT entry.successful))
    FROM poll_log
), days AS (
    SELECT building_name, timezone('UTC', logged_at)::DATE AS log_day, count(*) AS n_polls,
        count(*) FILTER (NOT successful) AS n_failed,
        sum(attempts)::BIGINT AS n_attempts, sum(failures)::BIGINT AS n_point_failures
    FROM log GROUP BY 1, 2
)
SELECT building_name, log_day, n_polls, n_failed,
    round_even(10000 * n_failed / n_polls, 0) / 100 AS loss_pct, n_attempts, n_point_failures
FROM days
