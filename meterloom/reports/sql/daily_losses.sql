-- Per building name and day with polls, the loss rate, with exact halves rounded to even.
SELECT building_name, log_day, n_polls, n_failed,
    (hundredths + (twice_rest > n_polls OR twice_rest = n_polls AND hundredths % 2 = 1)::INTEGER)
        / 100 AS loss_pct
FROM (
    SELECT building_name, timezone('UTC', logged_at)::DATE AS log_day, count(*) AS n_polls,
        count(*) FILTER (NOT successful) AS n_failed,
        10000 * n_failed // n_polls AS hundredths, 10000 * n_failed % n_polls * 2 AS twice_rest
    FROM poll_log
    GROUP BY 1, 2
)
