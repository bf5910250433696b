-- All usable hourly readings of each account, in ascending order.
SELECT account, list(kwh ORDER BY kwh) AS loads
FROM ${usable_readings} JOIN ${supply_lifetimes} USING (cups)
WHERE data_type = 'data_1h'
GROUP BY account
ORDER BY account
