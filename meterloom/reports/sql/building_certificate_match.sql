-- Each building's number of certificates and the newest of them.
WITH certificates AS (
    SELECT user_id, num_cas,
        max(cell_value) FILTER (qualifier = 'referencia_cadastral') AS plot,
        max(cell_value) FILTER (qualifier = 'data_entrada') AS data_entrada,
        max(cell_value) FILTER (qualifier = 'qualificacio') AS qualificacio
    FROM ${certificates_import}
    WHERE num_cas <> ''
    GROUP BY ALL
), buildings AS ${current_buildings},
matched AS (
    SELECT DISTINCT *
    FROM (SELECT building_code, unnest(string_split(ref_cadastral, ';')) AS plot FROM buildings)
    JOIN certificates USING (plot)
    WHERE plot <> ''
)
SELECT building_code, count(num_cas) OVER (PARTITION BY building_code) AS n_certificates,
    num_cas, data_entrada, qualificacio
FROM buildings LEFT JOIN matched USING (building_code)
QUALIFY row_number() OVER (
    PARTITION BY building_code
    ORDER BY data_entrada DESC NULLS LAST, num_cas DESC, user_id DESC) = 1
