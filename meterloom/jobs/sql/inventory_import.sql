-- One cleaned record per upload and building, taken from its last row.
WITH sheet AS (
    SELECT file_id, row_no, user_id, cells, cells[1] AS code, cells[8] AS use_name
    FROM sheet_rows
    WHERE kind = 'inventory' AND row_no >= 9
), uses AS (
    SELECT file_id, code, list(use_name ORDER BY first_row) AS tipus_us
    FROM (SELECT file_id, code, use_name, min(row_no) AS first_row FROM sheet GROUP BY ALL)
    GROUP BY ALL
), last_rows AS (
    SELECT *,
        string_split(cells[3], '(') AS town,
        [left(nullif(cell, ''), -1) FOR cell IN cells] AS shortened,
        [CASE WHEN regexp_full_match(trim(cell, ' '), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(cell AS DOUBLE) END FOR cell IN cells] AS numbers
    FROM sheet
    QUALIFY row_number() OVER (PARTITION BY file_id, code ORDER BY row_no DESC) = 1
)
SELECT r.file_id, row_no, user_id, r.code AS num_ens_inventari, cells[2] AS provincia,
    trim(town[1], ' ') AS municipi, left(town[2], -1) AS codi_postal,
    cells[4] AS via, cells[5] AS num_via, shortened[6] AS departament_assig_adscrip,
    cells[7] AS espai, tipus_us,
    numbers[9] AS sup_const_sobre_rasant, numbers[10] AS sup_const_sota_rasant,
    numbers[11] AS sup_const_total, numbers[12] AS sup_terreny,
    shortened[13] AS classificacio_sol, cells[14] AS qualificacio_urbanistica,
    cells[15] AS clau_qualificacio_urbanistica, shortened[16] AS ref_cadastral
FROM last_rows r
JOIN uses u ON r.file_id = u.file_id AND r.code IS NOT DISTINCT FROM u.code
