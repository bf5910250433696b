-- The losses of every building name on each day from 27 March to 7 April 2022.
SELECT c.building_name, c.log_day, coalesce(n_polls, 0) AS n_polls,
    coalesce(n_failed, 0) AS n_failed, loss_pct
FROM (
    SELECT building_name, DATE '2022-03-27' + unnest(range(12))::INTEGER AS log_day
    FROM (SELECT DISTINCT building_name FROM poll_log)
) c
LEFT JOIN ${daily_losses} d
    ON c.building_name IS NOT DISTINCT FROM d.building_name AND c.log_day = d.log_day
