-- uses: silver_shipments, logged_readings
WITH readings AS (
    SELECT *, reading_at < lag(reading_at) OVER (PARTITION BY shipment_id ORDER BY log_position) AS steps_back
    FROM logged_readings
    WHERE is_current
), moments AS (
    SELECT shipment_id, unnest([ship_timestamp, actual_arrival]) AS moment FROM silver_shipments
    UNION ALL
    SELECT shipment_id, reading_at
    FROM readings JOIN silver_shipments USING (shipment_id)
    WHERE reading_at BETWEEN ship_timestamp AND actual_arrival
), gaps AS (
    SELECT shipment_id, max(epoch_us(moment) - epoch_us(previous)) / 60000000 AS longest_gap_minutes
    FROM (SELECT *, lag(moment) OVER (PARTITION BY shipment_id ORDER BY moment) AS previous FROM moments)
    GROUP BY shipment_id
)
SELECT shipment_id, count(seq)::INTEGER AS usable_readings,
       (coalesce(reading_count, 0) - count(seq))::INTEGER AS unusable_entries,
       (count(*) FILTER (steps_back))::INTEGER AS out_of_order,
       (count(seq) - count(DISTINCT reading_at))::INTEGER AS repeated_times,
       longest_gap_minutes, longest_gap_minutes > 90 AS has_blind_spot
FROM silver_shipments JOIN gaps USING (shipment_id) LEFT JOIN readings USING (shipment_id)
GROUP BY shipment_id, reading_count, longest_gap_minutes
