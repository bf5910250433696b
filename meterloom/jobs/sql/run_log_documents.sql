-- One document per run.
SELECT log_id, first_time, n_lines,
    [line.entry FOR line IN lines IF line.log_type = 'gather'] AS gather_log,
    [line.entry FOR line IN lines IF line.log_type = 'store'] AS store_log,
    [line.entry FOR line IN lines IF line.log_type = 'harmonize'] AS harmonize_log
FROM (
    SELECT log_id, min(logged) AS first_time, count(*) AS n_lines,
        list({log_type: log_type, entry: logged || ': ' || message}
            ORDER BY logged, file_id, line_no) AS lines
    FROM ${log_lines}
    WHERE log_type IN ('gather', 'store', 'harmonize')
    GROUP BY log_id
)
