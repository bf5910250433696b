-- The last listed value of each field of each invoice revision.
WITH records AS (
    SELECT entity_id AS user_id, response_id, unnest(records) AS record,
        generate_subscripts(records, 1) AS place
    FROM ${good_responses}
    WHERE resource = 'invoices'
), cells AS (
    SELECT user_id, coalesce(record ->> 'id', '') AS invoice_id,
        coalesce(record ->> 'd_mod', '') AS d_mod, field.key AS qualifier,
        last(field.value ORDER BY response_id, place) AS cell_value
    FROM (SELECT *, unnest(map_entries(record::MAP(VARCHAR, VARCHAR))) AS field FROM records)
    WHERE field.key NOT IN ('id', 'd_mod') AND field.value IS NOT NULL
    GROUP BY ALL
)
SELECT *, d_mod = max(d_mod) OVER (PARTITION BY user_id, invoice_id) AS is_current FROM cells
