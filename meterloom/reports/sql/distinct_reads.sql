-- The distinct reads of named points, with their quarter-hour and their number if they are one.
SELECT *, floor(epoch_s / 900)::BIGINT AS quarter_no,
    CASE WHEN regexp_full_match(
                  trim(raw_value, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(raw_value AS DOUBLE))
         THEN TRY_CAST(raw_value AS DOUBLE) END AS number
FROM (SELECT DISTINCT building_id, point_name, epoch_s, raw_value FROM point_readings)
WHERE point_name IS NOT NULL AND raw_value IS NOT NULL AND abs(epoch_s) < 9e12
