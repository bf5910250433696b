-- The distinct instants landed for each chunk, with when each first landed.
SELECT c.cups, c.data_type, c.chunk_key, r.measured_at, r.epoch_s, min(landed_at) AS first_landed_at
FROM ${chunk_state_merge} c
JOIN ${timed_readings} r ON r.provider = 'distributor' AND r.meter_id = c.cups
    AND r.data_type = c.data_type AND r.local_day BETWEEN c.chunk_ini AND c.chunk_end
GROUP BY ALL
