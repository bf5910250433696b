-- The bursts of three or more failed polls, each less than 90 minutes after the one before.
WITH failures AS (
    SELECT building_id, logged_at, coalesce(
        logged_at >= lag(logged_at) OVER (PARTITION BY building_id ORDER BY logged_at)
            + INTERVAL 90 MINUTES, true) AS starts_burst
    FROM poll_log
    WHERE NOT successful
)
SELECT building_id, min(logged_at) AS first_failed_at, max(logged_at) AS last_failed_at,
    count(*) AS n_failed
FROM (
    SELECT *, sum(starts_burst::INTEGER) OVER (PARTITION BY building_id ORDER BY logged_at) AS burst
    FROM failures
)
GROUP BY building_id, burst
HAVING n_failed >= 3
