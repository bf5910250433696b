-- The range that each series covers, its saved coverage included.
SELECT provider, meter_id, r.data_type,
    least(min(measured_at), min(saved_from)) AS date_from,
    greatest(max(measured_at), max(saved_to)) AS date_to,
    count(*) AS n_rows, max(landed_at) AS last_landed_at
FROM meter_readings r
LEFT JOIN (
    SELECT entity_id, data_type, min(date_ini) AS saved_from, max(date_end) AS saved_to
    FROM gather_state
    WHERE job = 'metering'
    GROUP BY ALL
) s ON provider = 'platform' AND entity_id = meter_id AND s.data_type = r.data_type
WHERE measured_at IS NOT NULL
GROUP BY 1, 2, 3
