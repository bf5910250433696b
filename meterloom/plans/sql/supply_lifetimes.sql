-- The period to gather for each supply, on 10 April 2022.
WITH listed AS (
    SELECT cups, account,
        [CASE WHEN regexp_full_match(text, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') AND text >= '0001'
              THEN try_strptime(text, '%Y/%m/%d')::DATE END
         FOR text IN [valid_date_from, valid_date_to]] AS dates
    FROM supplies
    WHERE cups IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cups ORDER BY listing_id DESC) = 1
)
SELECT cups, account,
    CASE WHEN dates[1] IS NULL THEN 'rejected'
         WHEN dates[2] <= DATE '2022-04-11' THEN 'finished' ELSE 'open' END AS status,
    dates[1] AS date_ini,
    CASE status WHEN 'finished' THEN dates[2] WHEN 'open' THEN DATE '2022-04-11' END AS date_end
FROM listed
