-- The statistics of every point and quarter-hour.
SELECT building_id, point_name, to_timestamp(quarter_no * 900) AS bin_start, count(*) AS n_numeric,
    avg(number) AS mean_value, min(number) AS min_value, max(number) AS max_value
FROM ${distinct_reads}
WHERE number IS NOT NULL
GROUP BY ALL
