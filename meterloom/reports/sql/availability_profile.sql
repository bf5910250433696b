-- The share of successful polls per minute of the day, from 27 March to 7 April 2022.
SELECT building_name, strftime(timezone('UTC', logged_at), '%H:%M') AS minute_label,
    count(*) AS n_polls, avg(successful::INTEGER) AS availability
FROM poll_log
WHERE timezone('UTC', logged_at)::DATE BETWEEN DATE '2022-03-27' AND DATE '2022-04-07'
GROUP BY ALL
