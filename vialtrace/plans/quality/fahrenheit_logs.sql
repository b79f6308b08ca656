SELECT batch_date, shipment_id, carrier, len(temperatures)::INTEGER AS readings,
       len([degrees FOR degrees IN temperatures IF (degrees - 32) * 5 / 9 BETWEEN min_c AND max_c])::INTEGER
           AS in_range_if_fahrenheit,
       list_min(temperatures) >= -50 AND list_max(temperatures) <= 50 AS looks_plausible
FROM (
    SELECT *, required_temp_range[1] AS min_c, required_temp_range[2] AS max_c,
           [entry.temp_c FOR entry IN temperature_log IF entry.temp_c IS NOT NULL] AS temperatures
    FROM shipments
    WHERE len(required_temp_range) = 2
)
WHERE isfinite(min_c) AND isfinite(max_c) AND 2 * in_range_if_fahrenheit > readings
    AND len([degrees FOR degrees IN temperatures IF degrees BETWEEN min_c AND max_c]) = 0
