-- The mean daily loss rate per day of the year.
SELECT building_name, strftime(log_day, '%d/%b') AS day_label, count(*) AS n_days,
    avg(loss_pct) AS mean_loss_pct
FROM ${daily_losses}
GROUP BY ALL
