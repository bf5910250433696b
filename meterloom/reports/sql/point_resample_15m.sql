-- The quarter-hourly means of catalogued points from 7 to 9 April 2022.
WITH reads AS (
    SELECT * FROM ${distinct_reads} r SEMI JOIN device_points USING (building_id, point_name)
    WHERE epoch_s >= epoch(DATE '2022-04-07') AND epoch_s < epoch(DATE '2022-04-10')
), quarters AS (
    SELECT building_id, point_name,
        unnest(generate_series(min(quarter_no), max(quarter_no))) AS quarter_no
    FROM reads
    GROUP BY building_id, point_name
)
SELECT building_id, point_name, to_timestamp(quarter_no * 900) AS bin_start,
    count(number) AS n_numeric, avg(number) AS mean_value
FROM quarters LEFT JOIN reads USING (building_id, point_name, quarter_no)
GROUP BY ALL
