-- Who knows each supply code.
WITH known AS (
    SELECT cups AS code, account FROM supplies
    UNION ALL
    SELECT cell_value, NULL
    FROM ${raw_store_upsert}
    WHERE collection = 'supplies' AND cf = 'info' AND qualifier = 'cups'
)
SELECT translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')[:20]
        AS cups,
    count(DISTINCT account) AS n_accounts, count(*) FILTER (account IS NULL) AS n_devices,
    CASE WHEN n_devices = 0 THEN 'distributor_only'
         WHEN n_accounts = 0 THEN 'platform_only' ELSE 'both' END AS status
FROM known
WHERE trim(code, ' ') <> ''
GROUP BY 1
