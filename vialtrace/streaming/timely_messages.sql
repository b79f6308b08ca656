-- Each tracker message once, if it names a shipment and was received within a day of being measured.
SELECT DISTINCT *
FROM tracker_readings
WHERE shipment_id IS NOT NULL AND epoch_us(received_at) - epoch_us(measured_at) BETWEEN 0 AND 86400000000
