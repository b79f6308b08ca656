-- uses: silver_shipments
SELECT reading_id,
       CASE WHEN delivery > 1 THEN 'duplicate'
            WHEN deliveries.shipment_id IS NULL THEN 'missing_shipment_id'
            WHEN measured_at IS NULL THEN 'missing_measured_at'
            WHEN temp_c IS NULL THEN 'missing_temp_c'
            WHEN isnan(temp_c) OR abs(temp_c) > 50 THEN 'implausible_temp'
            WHEN received_at < measured_at THEN 'clock_ahead'
            WHEN epoch_us(received_at) - epoch_us(measured_at) > 86400000000 THEN 'too_late'
            WHEN silver_shipments.shipment_id IS NULL THEN 'unknown_shipment'
            WHEN min_c IS NULL THEN 'no_range' END AS reason,
       count(*) AS messages, deliveries.shipment_id, measured_at, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) AS delivery FROM tracker_readings) AS deliveries
LEFT JOIN silver_shipments ON deliveries.shipment_id = silver_shipments.shipment_id
WHERE reason IS NOT NULL
GROUP BY ALL
