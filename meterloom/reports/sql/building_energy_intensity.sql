-- Each building's use per month and square metre.
SELECT building_code, date_trunc('month', local_day)::DATE AS month_start, municipi,
    sup_const_total AS area_m2, count(DISTINCT cups) AS n_supplies,
    sum(n_hours)::BIGINT AS n_hours, sum(kwh) AS kwh,
    CASE WHEN sup_const_total > 0 THEN sum(kwh) / sup_const_total END AS kwh_per_m2
FROM ${current_buildings}
JOIN ${building_supplies} USING (building_code)
JOIN ${daily_consumption} USING (cups)
GROUP BY 1, 2, 3, 4
