-- The windows from each series' saved coverage up to 10 April 2022.
WITH RECURSIVE windows AS (
    SELECT device, frequency, span, 0 AS window_no, timezone('UTC', saved_to) AS since
    FROM ${platform_series}
    UNION ALL
    SELECT device, frequency, span, window_no + 1, since + span + INTERVAL 1 DAY
    FROM windows
    WHERE since < TIMESTAMP '2022-04-10'
)
SELECT device, frequency, window_no,
    timezone('UTC', since) AS window_from, timezone('UTC', since + span) AS window_to
FROM windows
WHERE since < TIMESTAMP '2022-04-10'
