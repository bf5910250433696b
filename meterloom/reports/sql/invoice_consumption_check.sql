-- Each current invoice beside the complete metered days of its period.
WITH cells AS (
    SELECT *,
        CASE WHEN regexp_full_match(cell_value, '\d{4}-\d\d-\d\d') AND cell_value >= '0001'
            THEN try_cast(cell_value AS DATE) END AS as_date,
        CASE WHEN regexp_full_match(cell_value, ' *-?\d+(\.\d+)? *')
            THEN try_cast(cell_value AS DOUBLE) END AS as_number,
        nullif(translate(trim(cell_value, ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')[:20], '') AS as_code
    FROM ${platform_invoices_import}
    WHERE is_current AND invoice_id <> ''
), invoices AS (
    SELECT user_id, invoice_id, max(as_code) FILTER (qualifier = 'cups') AS cups,
        max(as_number) FILTER (qualifier = 'consum') AS billed_kwh,
        max(as_date) FILTER (qualifier = 'data_inici') AS first_day,
        max(as_date) FILTER (qualifier = 'data_fi') AS last_day
    FROM cells GROUP BY ALL
), metered AS (
    SELECT user_id, invoice_id, i.cups,
        CASE WHEN first_day <= last_day THEN last_day - first_day + 1 END AS n_days,
        count(local_day) AS n_metered_days, billed_kwh, sum(kwh) AS metered_kwh
    FROM invoices i
    LEFT JOIN ${daily_consumption} d
        ON d.cups = i.cups AND is_complete AND local_day BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT *, CASE WHEN n_metered_days = n_days THEN billed_kwh - metered_kwh END AS difference_kwh
FROM metered
