-- The steps of each series in each run.
SELECT log_id, device, frequency, list(message ORDER BY logged, file_id, line_no) AS messages,
    count(*) FILTER (starts_with(message, 'failed')) AS n_failed_requests,
    messages[-1] = 'finish' AS is_finished
FROM ${log_lines}
WHERE device IS NOT NULL AND frequency IS NOT NULL
GROUP BY log_id, device, frequency
