-- The unbroken runs of failed polls.
WITH logs AS (
    SELECT *, row_number() OVER in_order AS place, lead(logged_at) OVER in_order AS next_at,
        place - row_number() OVER (
            PARTITION BY building_id, successful ORDER BY logged_at, poll_id) AS run_no
    FROM poll_log
    WINDOW in_order AS (PARTITION BY building_id ORDER BY logged_at, poll_id)
)
SELECT building_id, first(poll_id ORDER BY place) AS first_poll_id, min(logged_at) AS started_at,
    max(logged_at) AS last_failed_at, last(next_at ORDER BY place) AS recovered_at,
    count(*) AS n_failed
FROM logs
WHERE NOT successful
GROUP BY building_id, run_no
