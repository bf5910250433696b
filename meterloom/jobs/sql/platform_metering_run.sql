-- Each user's series after requesting the windows that start before April 2022.
WITH series AS (
    SELECT *, user_id IN (
        SELECT entity_id FROM service_responses WHERE resource = 'login'
        GROUP BY ALL HAVING last(status ORDER BY response_id) IS DISTINCT FROM 200) AS is_refused
    FROM (SELECT DISTINCT user_id, row_key AS device FROM raw_cells WHERE collection = 'supplies')
    JOIN ${platform_series} USING (device)
), answers AS (
    SELECT entity_id AS device, data_type AS frequency, span AS first_day, records
    FROM ${good_responses}
    WHERE resource = 'metering' AND page_no = 0
    QUALIFY response_id = max(response_id) OVER (PARTITION BY entity_id, data_type, span)
), requests AS (
    SELECT user_id, device, frequency, window_from, records
    FROM (
        SELECT *, timezone('UTC', window_from)::DATE::VARCHAR AS first_day
        FROM ${metering_request_windows}
    )
    JOIN series USING (device, frequency)
    LEFT JOIN answers USING (device, frequency, first_day)
    WHERE NOT is_refused AND window_from < TIMESTAMPTZ '2022-04-01 00:00:00+00'
), asked AS (
    SELECT user_id, device, frequency, count(*) AS n_asked,
        list(window_from ORDER BY window_from) FILTER (records IS NULL) AS failed
    FROM requests GROUP BY ALL
), saved AS (
    SELECT user_id, device, frequency, count(DISTINCT stamp) AS n_times,
        timezone('UTC', min(stamp)::TIMESTAMP) AS first_at,
        timezone('UTC', max(stamp)::TIMESTAMP) AS last_at
    FROM (SELECT *, unnest(records) ->> 'datetime' AS stamp FROM requests)
    WHERE length(stamp) = 19 AND try_cast(stamp AS TIMESTAMP)::VARCHAR = stamp
    GROUP BY ALL
)
SELECT user_id, device, frequency, coalesce(n_asked, 0) AS n_requests,
    coalesce(failed, []) AS failed_windows, coalesce(n_times, 0) AS n_saved,
    least(saved_from, first_at) AS date_from, greatest(saved_to, last_at) AS date_to,
    CASE WHEN is_refused THEN 'login refused'
         WHEN saved_to IS NULL THEN 'can''t find data' END AS error_text
FROM series
LEFT JOIN asked USING (user_id, device, frequency)
LEFT JOIN saved USING (user_id, device, frequency)
