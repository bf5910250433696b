-- Mean daily use in the 28 days before and after each measure.
WITH compared AS (
    SELECT file_id, row_no, cups, building_code, kwh,
        timezone('UTC', date_start)::DATE - local_day BETWEEN 1 AND 28 AS is_before,
        local_day - timezone('UTC', date_end)::DATE BETWEEN 1 AND 28 AS is_after
    FROM ${measures_import}
    JOIN ${building_supplies} USING (building_code)
    JOIN ${daily_consumption} USING (cups)
    WHERE date_start <= date_end AND is_complete
)
SELECT file_id, row_no, cups, building_code,
    count(*) FILTER (is_before) AS n_before, count(*) FILTER (is_after) AS n_after,
    avg(kwh) FILTER (is_before) AS kwh_before, avg(kwh) FILTER (is_after) AS kwh_after,
    kwh_after / nullif(kwh_before, 0) AS after_ratio
FROM compared
GROUP BY 1, 2, 3, 4
HAVING n_before >= 7 AND n_after >= 7
