-- Every uploaded measure, typed, with its stable id.
WITH typed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(trim(cell, ' '), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(cell AS DOUBLE) END FOR cell IN cells] AS numbers,
        [CASE WHEN strftime(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = cell
              THEN timezone('UTC', try_strptime(cell, '%Y-%m-%d %H:%M:%S'))
              END FOR cell IN cells] AS times
    FROM sheet_rows
    WHERE kind = 'measures' AND row_no >= 1
)
SELECT file_id, row_no, user_id,
    md5(string_split(file_path, '/')[-1]) || '~' || (row_no - 1) AS id_,
    cells[1] AS building_code, cells[2] AS improvement_type_level1,
    cells[3] AS improvement_type_level2, cells[4] AS improvement_type_level3,
    cells[5] AS improvement_type_level4, cells[6] AS description,
    numbers[7] AS improvement_percentage, times[8] AS date_start, times[9] AS date_end,
    numbers[10] AS investment_without_tax, cells[11] AS energy_type, cells[12] AS observations
FROM typed
