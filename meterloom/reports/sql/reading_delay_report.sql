-- How many instants first landed how many days after their time.
SELECT provider, data_type, delay_days, count(*) AS n_instants,
    sum(count(*)) OVER (PARTITION BY provider, data_type ORDER BY delay_days)
        / sum(count(*)) OVER (PARTITION BY provider, data_type) AS share_landed
FROM (
    SELECT *, timezone('UTC', landed_at)::DATE - timezone('UTC', measured_at)::DATE AS delay_days
    FROM meter_readings
    WHERE measured_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY provider, meter_id, data_type, measured_at ORDER BY landed_at) = 1
)
GROUP BY provider, data_type, delay_days
