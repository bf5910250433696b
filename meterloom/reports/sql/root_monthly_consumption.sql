-- Each root organization's use per month.
SELECT root_id, date_trunc('month', local_day)::DATE AS month_start,
    count(DISTINCT cups) AS n_supplies, sum(n_hours)::BIGINT AS n_hours, sum(kwh) AS kwh
FROM (
    SELECT DISTINCT root_id, cups
    FROM ${source_root_resolution} JOIN ${supply_lifetimes} ON account = username
)
JOIN ${daily_consumption} USING (cups)
GROUP BY ALL
